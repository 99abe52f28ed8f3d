"""Edge cases for every source table: nulls, ties, duplicates, boundaries, cycles, malformed text.

All names, messages, statements and corrupted files and payloads here are synthetic test data.
"""

from __future__ import annotations

import json
from datetime import date, datetime
from decimal import Decimal
from itertools import count

from martflow.sources import catalog
from tests.support import at

_ids = count(9_000_000)
DAY = date(2025, 3, 9)
APRIL, JULY, OCTOBER = (datetime(2025, month, 1) for month in (4, 7, 10))


def node(name: str) -> str:
    """Return the node ID of a model in the test project."""
    return f"model.odd.{name}"


def call(
    run: str, hook: str, seconds: float, model: str | None = None, **fields
) -> dict:
    """Build a hook call row with a unique ID."""
    return {
        "call_id": next(_ids),
        "run_id": run,
        "hook": hook,
        "called_at": at(seconds),
        "project_name": "odd",
        "target_database": "ODD_PROD",
        "target_schema": "marts",
        "model_name": model,
        "node_id": model and node(model),
        "target_table": model,
        **fields,
    }


def log_row(
    run: str, kind: str | None, model: str | None, status: str, start: float, **fields
):
    """Build an execution log row with a unique ID, serializing dict and list fields as JSON."""
    return {
        "process_execution_log_sk": next(_ids),
        "process_step_id": f"JOB_{run}",
        "record_type": kind,
        "model_name": model,
        "execution_status_name": status,
        "execution_start_tmstp": at(start),
        "insert_tmstp": at(start),
        **{
            name: json.dumps(value) if isinstance(value, dict | list) else value
            for name, value in fields.items()
        },
    }


CUSTOMERS = [
    (-1, "Ana", "Odd"),
    (-1, "Ana", "Odd"),
    (-1, " ana ", ""),
    (-2, None, "Only null order id"),
    (-3, "Zoë", 'No, "orders"'),
    (None, "No", "Id"),
]

ORDERS = [
    (-1, -1, DAY, "placed", at(0)),
    (-1, -1, DAY, "placed", at(0)),
    (-1, None, None, None, at(0)),
    (-1, -1, DAY, "cancelled", APRIL),
    (-1, -4, None, None, JULY),
    (-1, -4, None, None, OCTOBER),
    (-2, -1, date(1970, 1, 1), "～", at(1)),
    (-2, -1, date(2099, 12, 31), "\U0001f4e6", at(1)),
    (-3, -4, DAY, "return pending", at(2)),
    (-4, -4, date(2025, 3, 8), "cancelled", OCTOBER),
    (None, -2, DAY, "", at(3)),
]

PAYMENTS = [
    (-1, -1, "card", "pending", 1999, DAY, at(0)),
    (-1, -1, "card", "pending", 1999, DAY, at(0)),
    (-1, None, None, "success", None, None, APRIL),
    (-2, -2, "card", "refund", -1, DAY, OCTOBER),
    (-3, -3, "card", "refund", -500, DAY, at(5)),
    (-4, -3, "card", "success", 500, DAY, JULY),
    (-5, -4, "wallet", "success", 10**18, DAY, at(6)),
    (-6, -99, "voucher", "success", None, DAY, at(7)),
    (None, None, "card", "refund", -(10**12), DAY, at(8)),
]

STATUS_MAPPING = [
    ("placed", "Listed twice"),
    (None, "No code"),
    ("", " padded "),
    ('"', ""),
    ("a\\", 'one, "two"\nthree\r\nfour\r'),
    ("#", "null"),
    (None, None),
]

TIER_EXTRACTS = [
    (-1, None, at(-86400)),
    (-1, None, at(-3600)),
    (-1, "gold", at(0)),
    (-1, "silver", at(0)),
    (-1, None, at(0)),
    (-1, "Silver", APRIL),
    (-1, "silver", OCTOBER),
    (-4, "basic", at(0)),
    (-4, "basic", JULY),
    (None, "gold", at(0)),
]

ORDER_FILE = (
    "﻿id,user_id,order_date,status\r\n"
    '1,-1,2025-03-09,"placed\r\n'
    "\r\n"
    ",,,\n"
    "id,user_id,order_date,status\n"
    "2,-1,2025-02-29,placed\n"
    "3,-1,2025-3-9,placed\n"
    "+4,-1,2025-03-09,placed\n"
    "9223372036854775808,-1,2025-03-09,placed\n"
    "-9223372036854775808,007,2024-02-29, a\rb \n"
    "5, 1,2025-03-09,placed\n"
    "٦,-1,2025-03-09,placed\n"
    '7,-1,2025-03-09,"a,b"\n'
    " \n"
    "8\r,-1,2025-03-09,placed"
)
PAYMENT_FILE = (
    "h\n1,1,card,success,-5,2025-03-09\n2,1,card,success,1.0,2025-03-09\n3,,,,,\n"
)
LANDING_FILES = [
    ("odd/orders.csv", "orders", at(0), ORDER_FILE),
    ("odd/orders.csv", "orders", at(0), ORDER_FILE),
    ("odd/null.csv", "orders", at(1), None),
    ("odd/empty.csv", "orders", at(2), ""),
    (
        "odd/customers.csv",
        "customers",
        at(3),
        "\n-1, Ana ,O\\\n-1,,\n,No,Id\nx,Bad,Id\n1,Few",
    ),
    ("odd/payments.csv", "payments", at(4), PAYMENT_FILE),
    ("odd/other.csv", "coupons", at(5), "h\n1"),
]

PARENTS = [
    "source.odd.shop.orders",
    None,
    "source.odd.short",
    "metric.odd.m",
    "",
    "Model.odd.x",
]
HOOK_CALLS = [
    call("one", "run_start", 0.9),
    call("one", "run_start", 0.9, full_refresh=True, run_settings={"threads": 4}),
    call("one", "model_start", 1, "a", depends_on=[], materialization="Table"),
    *[call("one", "model_start", 1.9999, "a", depends_on=PARENTS, query_id="q0")] * 2,
    call("one", "model_end", 2.1, "a", query_id="q1", model_rows=0),
    call(
        "one",
        "model_start",
        3,
        "b",
        depends_on=[node("a")] * 2,
        materialization="incremental",
    ),
    call("one", "model_end", 2.5, "b", query_id="q2", model_rows=10),
    call("one", "model_start", 4, "c", depends_on=[node("b"), node("d")]),
    call("one", "model_start", 4, None, node_id=node("d"), depends_on=[node("c")]),
    call("one", "model_end", 5, "never_started", query_id="q2", model_rows=7),
    call("one", "run_end", 904),
    call("one", "run_end", 2000),
    call(
        "two",
        "model_start",
        10,
        "loop",
        depends_on=[node("loop"), "source.odd.shop.orders"],
    ),
    call("two", "model_end", 910.000001, "loop"),
    call(
        "two",
        "model_start",
        10,
        "s",
        node_id="source.odd.x.s",
        depends_on=["source.odd.x.s"],
    ),
    call("two", "model_end", 11, "a", model_rows=1),
    call("two", "model_end", 11, "b", model_rows=20),
    call("two", "other_hook", 12, "b"),
    *(
        call("stored", "model_end", 60.1, model, query_id="q1", model_rows=3)
        for model in ("twice", "cut_off", "foreign", "text_timeline")
    ),
    call("stored", "run_end", 90),
]

RUN_RESULTS = [
    ("one", 1, "a", "success", "built", 2.675),
    ("one", 1, "a", "success", "built", 2.675),
    ("one", 2, "b", "error", None, -2.675),
    ("one", 3, "b", "skipped", None, float("nan")),
    ("one", 4, "c", "skipped", None, float("inf")),
    ("one", 5, "d", "skipped", None, None),
    ("one", 6, "unexplained", "skipped", None, 0.004),
    ("one", 10, None, "Error", "", 1e9),
    ("stored", 2, "twice", "error", "second", 1.0),
    ("stored", 1, "twice", "error", 'it\'s "bad"\r\n\U0001f9e9' * 60, 1.0),
    ("stored", 3, None, "error", "", 1.0),
    ("stored", 4, "left_out", "skipped", None, 0.0),
    ("stored", 5, "foreign", "skipped", None, 0.0),
    ("no_calls", 1, "a", None, None, 0.0),
]

SOURCES = {
    "source_2": {"type": "seed", "name": "customers"},
    "source_10": {"Type": "ref", "node_id": 5},
    "source_3": "no object",
    "source_4": None,
}
EVENTS = [
    {
        "step_number": "x",
        "step_type": "JOB_COMPLETE",
        "timestamp": "t",
        "note": {"kept": None},
    },
    7,
    None,
    {
        "step_number": "9",
        "step_type": "JOB_START",
        "timestamp": "t",
        "query_result": [],
    },
]
NESTED_MODELS = [
    {
        "model_name": "a",
        "status": "FAILED",
        "error": "",
        "execution_time_seconds": "slow",
    },
    "no object",
    {"model_name": "a", "status": "SUCCESS", "start_time": "2025-03-09 02:30:00.250"},
    {
        "model_name": "b",
        "status": "SUCCESS",
        "end_time": "soon",
        "duration_seconds": 74,
    },
]
EXECUTION_LOG = [
    log_row("stored", "JOB", None, "RUNNING", 0, step_execution_obj="null"),
    log_row(
        "stored", "JOB", None, "SUCCESS", 0, step_execution_obj={"total_models": "many"}
    ),
    log_row(
        "stored",
        "MODEL",
        "twice",
        "RUNNING",
        1.9,
        update_tmstp=at(50),
        source_obj=SOURCES,
    ),
    log_row(
        "stored", "MODEL", "twice", "FAILED", 2, rows_inserted=99, source_obj=["a"]
    ),
    log_row(
        "stored",
        "MODEL",
        "cut_off",
        "RUNNING",
        3,
        step_execution_obj='{"query_id_start":"q"',
    ),
    log_row(
        "stored",
        "MODEL",
        "foreign",
        "RUNNING",
        3,
        step_execution_obj={"execution_timeline": EVENTS},
    ),
    log_row(
        "stored",
        "MODEL",
        "text_timeline",
        "RUNNING",
        3,
        step_execution_obj={
            "query_id_start": "q",
            "execution_timeline": json.dumps(EVENTS),
        },
        destination_obj='{"table": "t"} trailing',
    ),
    log_row(
        "stored",
        "MODEL",
        None,
        "FAILED",
        4,
        execution_end_tmstp=at(3),
        error_message_obj="",
    ),
    log_row("same_key", "JOB", None, "SUCCESS", 4),
    log_row(
        "same_key",
        "MODEL",
        "a",
        "SUCCESS",
        4,
        source_obj='{"source_1": {}, "source_1": {}}',
    ),
    log_row(
        "no_job",
        "MODEL",
        "a",
        "FAILED",
        5,
        error_message_obj={"error_message": 'a\n"b"'},
    ),
    log_row(
        "no_models",
        "JOB",
        None,
        "SUCCESS",
        6,
        source_obj=" 1 ",
        destination_obj="{'a': 1}",
    ),
    log_row("blank_type", "", "a", "SUCCESS", 7),
    log_row(
        "legacy",
        None,
        "stray",
        "FAILED",
        8.9,
        execution_end_tmstp=at(9.1),
        execution_type_name="DBT_JOB_RUN",
        source_obj={"dim_customers": SOURCES, "empty": {}, "type": "job"},
        step_execution_obj={"models": NESTED_MODELS},
        destination_data_cnt_obj={"total_models": 4, "Success": 2},
    ),
    log_row(
        "legacy",
        None,
        None,
        "FAILED",
        9,
        step_execution_obj={"models": {"status": "FAILED"}},
    ),
]

STATEMENT = (
    "select * FROM\tDB.s.Orders\nleft JOIN Db.S.Größe_Ä.extra on 1 -- from a.b.c\n"
    "xfrom no.no.no éjoin no.no.no \U00020000from no.no.no from two.parts"
)
QUERY_HISTORY = [
    ("q1", "session", at(1), at(7200), "WH_ODD", STATEMENT, 1, 5, None, 9, 9, 9),
    ("q1", "session", at(0), None, "WH_ODD", None, 1, 6, 6, None, None, None),
    ("q1", "account", at(1), at(5400.5), "WH_ODD", STATEMENT, 1, 7, 7, 7, 7, 7),
    (
        "q2",
        "account",
        at(3000),
        datetime(9999, 1, 1),
        "WH_ODD",
        "join x.y.z",
        1,
        8,
        8,
        8,
        None,
        8,
    ),
    ("q3", "archive", at(10), at(20), "WH_ODD", None, None, 1, 1, 1, 1, 1),
    (
        "q4",
        "account",
        at(30),
        at(20),
        "WH_ODD",
        None,
        None,
        None,
        None,
        None,
        None,
        None,
    ),
]

WAREHOUSE_METERING = [
    ("WH_ODD", None, at(-3600), at(0), Decimal("0.5")),
    ("WH_ODD", "SMALL", at(0), at(1800), None),
    ("WH_ODD", "SMALL", at(1800), at(9000), Decimal("2.25")),
    ("WH_ODD", "SMALL", at(9000), at(9000), Decimal("1")),
]

STORAGE_USAGE = [("～", DAY, None, 0), ("\U0001f4e6", DAY, 1, None)]

EDGE_CASE_ROWS = [
    (catalog.CUSTOMERS, CUSTOMERS),
    (catalog.ORDERS, ORDERS),
    (catalog.PAYMENTS, PAYMENTS),
    (catalog.STATUS_MAPPING, STATUS_MAPPING),
    (catalog.TIER_EXTRACTS, TIER_EXTRACTS),
    (catalog.LANDING_FILES, LANDING_FILES),
    (catalog.HOOK_CALLS, HOOK_CALLS),
    (catalog.RUN_RESULTS, RUN_RESULTS),
    (catalog.EXECUTION_LOG, EXECUTION_LOG),
    (catalog.QUERY_HISTORY, QUERY_HISTORY),
    (catalog.WAREHOUSE_METERING, WAREHOUSE_METERING),
    (catalog.STORAGE_USAGE, STORAGE_USAGE),
]
