"""Property tests for merges, snapshots and audit log construction.

Merges and snapshots are compared with Python reference implementations on generated
rows with many ties.
"""

from hypothesis import given, settings
from hypothesis import strategies as st

from martflow.operators.incremental import MergeRule, batches_from_cutoffs, merge_batch
from martflow.operators.rows import literal_rows
from martflow.operators.snapshots import versions
from martflow.plans.audit.hooks import build_log_from_calls
from martflow.plans.reports.runs import get_model_timeline
from martflow.sources.catalog import HOOK_CALLS, QUERY_HISTORY, RUN_RESULTS
from martflow.sources.tables import get_output_table
from tests import odd_rows
from tests.support import at, row_multiset, create_df

FEW_EXAMPLES = settings(max_examples=4, deadline=None, database=None, derandomize=True)
SCHEMA = "key int, loaded timestamp_ntz, state string"
CHANGES = st.lists(
    st.tuples(
        st.sampled_from([None, *range(8)]),
        st.integers(0, 5).map(at),
        st.sampled_from([None, "a", "gone", "z"]),
    ),
    min_size=30,
    max_size=40,
)


def sort_oldest_first(changes):
    keyed_changes = (change for change in changes if change[0] is not None)
    return sorted(keyed_changes, key=lambda change: (change[1], change[2] or ""))


@FEW_EXAMPLES
@given(changes=CHANGES, cuts=st.sets(st.integers(0, 6).map(at), min_size=1, max_size=2))
def test_merge_result_is_independent_of_batch_boundaries(spark, changes, cuts):
    rule = MergeRule(["key"], ["loaded", "state"], delete_when="state = 'gone'")
    table = get_output_table(spark, None, "merged", SCHEMA, rule.natural_keys)
    for batch in batches_from_cutoffs(cuts):
        merge_batch(
            table,
            create_df(changes, SCHEMA).filter(batch.holds("loaded")),
            rule,
            batch.number,
        )
    latest_by_key = {change[0]: change for change in sort_oldest_first(changes)}
    assert row_multiset(table.read()) == row_multiset(
        change for change in latest_by_key.values() if change[2] != "gone"
    )


@FEW_EXAMPLES
@given(changes=CHANGES)
def test_snapshot_versions_have_no_gaps_or_overlaps(spark, changes):
    states = {
        (key, loaded_at): state for key, loaded_at, state in sort_oldest_first(changes)
    }
    expected, current_versions = [], {}
    for (key, loaded_at), state in states.items():
        if key in current_versions and current_versions[key][3] == state:
            continue
        if key in current_versions:
            current_versions[key][2] = loaded_at
        current_versions[key] = [key, loaded_at, None, state]
        expected.append(current_versions[key])
    assert row_multiset(
        versions(create_df(changes, SCHEMA), ["key"], ["state"], "loaded")
    ) == row_multiset(expected)


def test_build_log_ignores_input_order_and_duplicates_and_numbers_events_from_one(
    spark, odd_dir
):
    calls_df, results_df, history_df = (
        source.read(spark, odd_dir)
        for source in (HOOK_CALLS, RUN_RESULTS, QUERY_HISTORY)
    )
    reversed_duplicates_df = literal_rows(
        spark, odd_rows.HOOK_CALLS[::-1] * 2, calls_df.schema
    )
    log_df = build_log_from_calls(
        reversed_duplicates_df, results_df.union(results_df), history_df
    ).checkpoint()
    assert row_multiset(log_df) == row_multiset(
        build_log_from_calls(calls_df, results_df, history_df)
    )
    events = get_model_timeline(log_df).collect()
    assert events and all(event.step_number == event.event_no for event in events)
