"""Text and array column expressions shared by several operators."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by the empty string."""
    return F.coalesce("text", F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, so the result is independent of locale and Unicode version."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def hex64(value: Column) -> Column:
    """Format the bits of a bigint as 16 lowercase hexadecimal digits."""
    return F.format_string("%016x", value)


def hamming_distance(left: Column, right: Column) -> Column:
    """Count the bits that differ between two bigints."""
    return F.bit_count(left.bitwiseXOR(right))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark re-evaluates an expression inside a lambda for every array element, and may inline a
    named column there. Binding it to a lambda variable keeps the cost linear on long texts.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_runs(
    sorted_array: Column,
    reduce_run: Callable[[Column, Column, Column], Column],
    key: Callable[[Column], Column] = lambda item: item,
) -> Column:
    """Apply ``reduce_run(items, start, end)`` to each run of equal ``key`` in a sorted array.

    Runs are passed as index bounds, because ``slice`` inside a lambda copies the whole array.
    """

    def reduce_runs(items: Column) -> Column:
        def is_boundary(i: Column) -> Column:
            return ~key(F.get(items, i - 1)).eqNullSafe(key(F.get(items, i)))

        def reduce_between(boundaries: Column) -> Column:
            ends = F.slice(boundaries, 2, F.size(boundaries))
            return F.transform(
                ends, lambda end, i: reduce_run(items, boundaries[i], end)
            )

        return let(
            F.filter(F.sequence(F.lit(0), F.size(items)), is_boundary), reduce_between
        )

    return let(sorted_array, reduce_runs)
