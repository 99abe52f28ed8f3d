"""Weighted SimHash fingerprints and Hamming distance search, using only DataFrame operations.

The search uses permuted block tables (Manku, Jain and Das Sarma, 2007). The 64 bits are split into
blocks, and each table is keyed by all but ``radius`` of them. Fingerprints within ``radius`` bits
differ in at most ``radius`` blocks, so they share a key in at least one table.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations, count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martflow.llm.corpus import DOCUMENT_KEY, repeat_rows, text_key
from martflow.llm.expressions import (
    WORD,
    hamming_distance,
    let,
    map_runs,
    text_or_empty,
)
from martflow.operators.joins import broadcast_if_small, skew_join
from martflow.session import checkpoint

BITS = 64
MAX_RADIUS = 8

# Table key width scales with the number of fingerprints, clamped to these bounds.
_MIN_KEY_BITS, _MAX_KEY_BITS = 24, 40


def simhash_fingerprints(
    docs: DataFrame, shingle_words: int = 2, carry: Sequence[str] = ()
) -> DataFrame:
    """Compute a SimHash fingerprint for each text, so that similar texts differ in few bits.

    A term is a shingle of ``shingle_words`` lowercased words, or all words of a shorter text. Its
    weight, ``1 + ln(frequency)``, is added for each bit set in its hash and subtracted for each
    unset bit. The fingerprint sets the bits with a positive sum. Sums are aggregated map-side, so
    only one row per document is shuffled.

    Returns:
        One row per input row: ``doc_id``, the ``carry`` columns and ``fingerprint`` (bigint).

    Null texts and texts without words get fingerprint 0, since a zero sum leaves a bit unset. Null
    ids and duplicate rows are processed normally. Other columns are ignored, and empty input
    returns no rows.
    """
    if shingle_words < 1:
        raise ValueError("term_words must be positive")
    terms = F.posexplode_outer(_term_frequencies(text_or_empty(), shingle_words))
    passthrough = F.struct(*carry).alias("carried")
    doc_terms = docs.select("doc_id", text_key(), passthrough, "text").select(
        *DOCUMENT_KEY, "carried", terms.alias("place", "term")
    )
    # Fixed-point weights (units of 1/16) make the sums independent of aggregation order.
    weighted = doc_terms.selectExpr(
        "*", "term.hash", "bigint(16 * (1 + ln(term.frequency))) AS weight"
    )
    bit_sums = weighted.groupBy(
        *DOCUMENT_KEY, *(f"carried.`{name}`" for name in carry)
    ).agg(
        F.expr("count_if(nvl(place, 0) = 0) AS _rows"),
        *(
            F.expr(f"sum(weight * ((hash >> {i} & 1) * 2 - 1)) AS _bit{i}")
            for i in range(BITS)
        ),
    )
    fingerprint_sql = " | ".join(f"if(_bit{i} > 0, 1L << {i}, 0L)" for i in range(BITS))
    fingerprints = bit_sums.withColumn("fingerprint", F.expr(fingerprint_sql))
    return repeat_rows(fingerprints, F.col("_rows")).select(
        "doc_id", *carry, "fingerprint"
    )


def simhash_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching bits: 1 for equal fingerprints, about 0.5 if unrelated."""
    return 1 - hamming_distance(left, right) / BITS


def find_near_fingerprints(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = 512
) -> DataFrame:
    """Pair each distinct non-null ``fingerprint`` once with each ``other`` within ``radius``."""
    neighbours = _search_neighbours(
        _group_by_fingerprint(fingerprints), radius, tile_size
    )
    pairs = neighbours.select(
        "fingerprint", F.explode("near.fingerprint").alias("other")
    )
    return pairs.withColumn(
        "distance", hamming_distance(F.col("fingerprint"), F.col("other"))
    )


def with_neighbour_stats(
    fingerprints: DataFrame, radius: int = 3, tile_size: int = 512
) -> DataFrame:
    """Add statistics on each document's neighbours within ``radius`` bits, without listing pairs.

    ``n_near`` counts the other rows within the radius, and ``first_near_id`` is the smallest id
    within it, including the row's own. Existing columns with these names are replaced. Both are
    null for a null fingerprint. ``fingerprints`` is read twice, so cache or checkpoint it first.
    """
    groups = _group_by_fingerprint(fingerprints)
    partial_stats = _search_neighbours(groups, radius, tile_size).selectExpr(
        "fingerprint",
        "aggregate(near.rows, 0L, (a, b) -> a + b) AS rows",
        "array_min(near.first_id) AS first_id",
    )
    stats_expr = F.expr(
        "struct(sum(rows) - 1 AS n_near, min(first_id) AS first_near_id) AS _around"
    )
    stats = groups.unionByName(partial_stats).groupBy("fingerprint").agg(stats_expr)
    docs = fingerprints.drop("n_near", "first_near_id")
    packed = docs.select("fingerprint", F.struct("*").alias("row"))
    return skew_join(packed, stats, ["fingerprint"], "left").select(
        "row.*", "_around.*"
    )


def table_masks(radius: int, key_bits: int) -> list[int]:
    """Return each table's key mask as a signed bigint, using the fewest blocks for ``key_bits``."""
    n_blocks = next(n for n in count(radius + 1) if BITS * (n - radius) >= key_bits * n)
    block_masks = [
        sum(1 << bit for bit in range(block, BITS, n_blocks))
        for block in range(n_blocks)
    ]
    masks = map(sum, combinations(block_masks, n_blocks - radius))
    return [mask - (mask >> (BITS - 1) << BITS) for mask in masks]


def _term_frequencies(text: Column, shingle_words: int) -> Column:
    """Return an array with the ``hash`` and ``frequency`` of each distinct term."""

    def hash_shingles(words: Column) -> Column:
        first_words = F.slice(
            words, 1, F.greatest(F.size(words) - shingle_words + 1, F.lit(1))
        )
        return F.transform(
            first_words,
            lambda word, i: F.xxhash64(
                word, *(F.get(words, i + n) for n in range(1, shingle_words))
            ),
        )

    def count_term(sorted_hashes: Column, start: Column, end: Column) -> Column:
        return F.struct(
            sorted_hashes[start].alias("hash"), (end - start).alias("frequency")
        )

    words = F.regexp_extract_all(F.lower(text), F.lit(WORD), 0)
    return map_runs(F.sort_array(let(words, hash_shingles)), count_term)


def _group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Checkpoint one row per distinct fingerprint, so that duplicates are searched only once."""
    groups = fingerprints.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    return checkpoint(
        groups.agg(F.count("*").alias("rows"), F.min("doc_id").alias("first_id"))
    )


def _search_neighbours(groups: DataFrame, radius: int, tile_size: int) -> DataFrame:
    """Return rows of a ``fingerprint`` and a partial list of the groups ``near`` it.

    Each neighbour appears once across a fingerprint's rows. Table buckets are split into tiles of
    about ``tile_size`` fingerprints, and every pair of tiles in a bucket is compared. This spreads
    skewed buckets across tasks without dropping matches.
    """
    if not 0 <= radius <= MAX_RADIUS or tile_size < 1:
        raise ValueError(
            f"radius must be between 0 and {MAX_RADIUS}, and tile_size positive"
        )
    key_bits = min(max(groups.count().bit_length(), _MIN_KEY_BITS), _MAX_KEY_BITS)
    masks = F.from_json(F.lit(str(table_masks(radius, key_bits))), "array<bigint>")
    bucket_key = ["table_no", "key"]
    entries = groups.select(
        F.struct("*").alias("member"), F.posexplode(masks)
    ).selectExpr("pos AS table_no", "member.fingerprint & col AS key", "member")
    bucket_sizes = entries.groupBy(*bucket_key).count().filter("count > 1")
    tile_counts = checkpoint(
        bucket_sizes.selectExpr(*bucket_key, f"int(ceil(count / {tile_size})) AS tiles")
    )
    tiles = checkpoint(
        skew_join(
            entries, broadcast_if_small(tile_counts, tile_counts.count()), bucket_key
        )
        .groupBy(
            *bucket_key,
            "tiles",
            F.expr("pmod(hash(member.fingerprint), tiles) AS tile"),
        )
        .agg(F.collect_list("member").alias("members"))
    )
    every_tile = "explode(sequence(0, tiles - 1))"
    probes = tiles.selectExpr(
        *bucket_key, "tile AS x", f"{every_tile} AS y", "members AS probes"
    )
    targets = tiles.selectExpr(
        *bucket_key, f"{every_tile} AS x", "tile AS y", "members"
    )

    def find_matches(probe: Column) -> Column:
        def is_new_match(member: Column) -> Column:
            diff_bits = probe.bitwiseXOR(member["fingerprint"])
            earlier_masks = F.slice(masks, 1, F.col("table_no"))
            already_compared = F.exists(
                earlier_masks, lambda mask: diff_bits.bitwiseAND(mask) == 0
            )
            return (
                (F.bit_count(diff_bits) <= radius)
                & (diff_bits != 0)
                & ~already_compared
            )

        return F.struct(
            probe.alias("fingerprint"), F.filter("members", is_new_match).alias("near")
        )

    matches = F.filter(
        F.transform("probes.fingerprint", find_matches), lambda m: F.size(m["near"]) > 0
    )
    return probes.join(targets, [*bucket_key, "x", "y"]).select(F.inline(matches))
