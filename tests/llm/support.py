"""Small test corpora and assertion helpers. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "text_key score size copies rows row fingerprint kept spans seed document kind commit _place"
).split()

PYTHON_OPERATORS = ("Python", "Arrow", "Pandas")


def random_text(seed: int, num_words: int) -> str:
    """Generate a reproducible text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=5)) for _ in range(num_words))


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\x0b\x0c\r"),
    (4, "one"),
    (5, "ONE"),
    (6, "Straße İSTANBUL ΟΔΟΣ e\u0301 漢字 \U0001f9e9\u00a0x \x00 ▁ <|endoftext|>"),
    (7, "a repeated row"),
    (7, "a repeated row"),
    (8, "one id"),
    (8, "with two texts"),
    (None, "no id"),
    (None, "one"),
    (None, None),
    (-(2**63), "the least id"),
    (2**63 - 1, "The least id"),
    (9, random_text(0, 30_000)),
    (10, "x" * 20_000),
]


def documents(rows: Iterable[tuple], extra_schema: str = "") -> DataFrame:
    """Build a ``doc_id``/``text`` DataFrame with extra columns that collide with internal names."""
    docs = create_df(
        rows, f"doc_id bigint, text string{extra_schema and ', '}{extra_schema}"
    )
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("untouched")))


def assert_unchanged_rows(result: DataFrame, docs: DataFrame) -> list[tuple]:
    """Assert that ``result`` has only unmodified rows of ``docs``; return their IDs and texts."""
    rows = result.collect()
    assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    return [row[:2] for row in rows]


def assert_native_plan(result: DataFrame) -> None:
    """Assert that the plan has no Python operators, Cartesian products or nested loop joins."""
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert not [
        name for name in (*PYTHON_OPERATORS, "Cartesian", "NestedLoop") if name in plan
    ]


def signed(bits: int) -> int:
    """Reinterpret an unsigned 64-bit integer as a signed bigint."""
    return bits - (bits >> 63 << 64)


def distance(a: int, b: int) -> int:
    """Return the Hamming distance between two bigints."""
    return ((a ^ b) % 2**64).bit_count()


def clustered_fingerprints(seed: int, count: int) -> list[int]:
    """Generate clustered fingerprints by flipping bits in previously generated ones.

    This puts many pairs close to any small Hamming distance threshold.
    """
    rng = random.Random(seed)
    fingerprints = [0, 2**64 - 1]
    while len(fingerprints) < count:
        flipped_bits = rng.sample(range(64), rng.choice([1, 1, 2, 3, 4, 5, 6, 30]))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    return sorted(set(map(signed, fingerprints)))
