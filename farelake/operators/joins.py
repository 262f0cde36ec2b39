"""Joins and set differences on nullable or skewed keys.

A DataFrame is broadcast only after checking its row count. Above the limit the join shuffles, and
hot keys either bypass the shuffle or are salted. Adaptive query execution alone can miss this skew:
it measures partitions in bytes, and rows with the same key compress very well.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.sources.scratch import snapshot

MAX_BROADCAST_ROWS = 500_000
# A single task can comfortably process a group of up to this many rows.
MAX_COLD_ROWS = 100_000
# Hot key detection samples about this many rows from a group of MAX_COLD_ROWS rows.
_SAMPLED_ROWS = 50
# Any key outside the top 10,000 holds less than 0.01% of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000
# Number of keys per 64-bit Bloom filter word. Each key sets four bits in its word.
_KEYS_PER_WORD = 4
MAX_FILTER_WORDS = 2**22
_BLOOM_COLUMNS = ("_hash", "_word", "_bits", "_set")


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow DataFrame with ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Broadcast ``lookup_df`` if it is small enough. This runs a count, so materialize it first."""
    return F.broadcast(lookup_df) if fits_broadcast(lookup_df.count()) else lookup_df


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe inner, left, semi or anti join, keeping the key columns from ``left``."""
    if not keys:
        raise ValueError("a join needs at least one key")
    key_aliases = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def join_spread(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    *,
    like: DataFrame | None = None,
) -> DataFrame:
    """Run :func:`join_null_safe` on a deduplicated, possibly skewed ``left`` and a materialized ``right``.

    If ``right`` is too large to broadcast, hot keys are salted and their rows in ``right`` are
    replicated for each salt. Hot keys are detected in ``left``; if that is expensive to compute
    twice, pass a similarly distributed DataFrame as ``like``. Salting never changes the result.
    """
    if fits_broadcast(right.count()):
        return join_null_safe(left, F.broadcast(right), keys, how)

    hot_keys_df = F.broadcast(
        snapshot(_find_hot_keys(left if like is None else like, keys))
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    row_salt = F.pmod(F.xxhash64(*left.columns), num_salts)
    exploded_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
    salted_df, replicated_df = (
        join_null_safe(df, hot_keys_df, keys, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
        for df, salt in ((left, row_salt), (right, exploded_salts))
    )
    return join_null_safe(salted_df, replicated_df, [*keys, "_salt"], how).drop("_salt")


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one task and the number of ``_salts`` each needs."""
    fraction = min(_SAMPLED_ROWS / MAX_COLD_ROWS, 1.0)
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    num_salts = F.least(
        F.ceil(F.col("count") / (fraction * MAX_COLD_ROWS)), F.lit(_MAX_SALTS)
    )
    hot_keys_df = counts_df.select(*keys, num_salts.alias("_salts")).filter(
        "_salts > 1"
    )
    return hot_keys_df.orderBy(F.desc("_salts")).limit(_MAX_HOT_KEYS)


def semi_join_groups(
    df: DataFrame, groups_df: DataFrame, keys: Sequence[str], size: str
) -> DataFrame:
    """Semi join ``df`` to a materialized ``groups_df`` whose ``size`` column is each group's row count.

    If there are too many groups to broadcast, only the hot keys are broadcast, so their rows avoid
    the shuffle. The threshold is high enough that all hot keys always fit in a broadcast.
    """
    group_count, total_rows, max_group_size = groups_df.agg(
        F.count("*"), F.sum(size), F.max(size)
    ).first()
    if fits_broadcast(group_count):
        return join_null_safe(
            df, F.broadcast(groups_df.select(*keys)), keys, "left_semi"
        )

    skew_threshold = max(total_rows // (MAX_BROADCAST_ROWS + 1), MAX_COLD_ROWS)
    cold_keys_df = groups_df.filter(F.col(size) <= skew_threshold).select(*keys)
    if max_group_size <= skew_threshold:
        return join_null_safe(df, cold_keys_df, keys, "left_semi")
    hot_keys_df = F.broadcast(
        groups_df.filter(F.col(size) > skew_threshold).select(*keys)
    )
    hot_df, remaining_df = (
        join_null_safe(df, hot_keys_df, keys, how) for how in ("left_semi", "left_anti")
    )
    return hot_df.union(join_null_safe(remaining_df, cold_keys_df, keys, "left_semi"))


def possible_matches(
    stored: DataFrame, incoming_df: DataFrame, incoming_count: int
) -> DataFrame:
    """Return the ``stored`` rows that may match a row in ``incoming_df``, including false positives.

    Uses a Bloom filter of the incoming rows, so a large table is scanned but not shuffled. The
    false positive rate is about 0.5% and rises above 16 million incoming rows because the filter
    size is capped. There are no false negatives.
    """
    bloom_df = F.broadcast(_build_bloom_filter(incoming_df, incoming_count))
    probe_df = _with_bloom_bits(stored, incoming_df.columns, incoming_count)
    return (
        probe_df.join(bloom_df, "_word")
        .filter("(_bits & _set) = _bits")
        .drop(*_BLOOM_COLUMNS)
    )


def anti_join_keys(
    df: DataFrame, excluded_df: DataFrame, *, like: DataFrame | None = None
) -> DataFrame:
    """Anti join a deduplicated ``df`` to the materialized keys in ``excluded_df``; null matches null.

    If there are too many keys to broadcast, their Bloom filter is broadcast instead. Only candidate
    matches are shuffled for :func:`join_spread`; all other rows bypass the shuffle.
    """
    keys = excluded_df.columns
    key_count = excluded_df.count()
    if fits_broadcast(key_count):
        return join_null_safe(df, F.broadcast(excluded_df), keys, "left_anti")

    # Equal values have the same hash only if they have the same type.
    cast_df = excluded_df.select(
        *(F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys)
    )
    bloom_df = F.broadcast(snapshot(_build_bloom_filter(cast_df, key_count)))
    probe_df = _with_bloom_bits(df, keys, key_count).join(bloom_df, "_word", "left")
    is_hit = F.expr("(_bits & _set) <=> _bits")
    candidates_df, unmatched_df = (
        probe_df.filter(cond).drop(*_BLOOM_COLUMNS) for cond in (is_hit, ~is_hit)
    )
    return unmatched_df.unionByName(
        join_spread(candidates_df, excluded_df, keys, "left_anti", like=like)
    )


def _with_bloom_bits(df: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Add each key's ``_word`` index and ``_bits`` mask for a Bloom filter of ``size`` keys."""
    word_expr = f"pmod(_hash >> 24, {min(size // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)}) AS _word"
    bits_expr = " | ".join(
        f"shiftleft(1L, int((_hash >> {shift}) & 63))" for shift in range(0, 24, 6)
    )
    hashed_df = df.selectExpr("*", f"xxhash64({', '.join(keys)}) AS _hash")
    return hashed_df.selectExpr("*", word_expr, f"{bits_expr} AS _bits")


def _build_bloom_filter(keys: DataFrame, size: int) -> DataFrame:
    """Build a Bloom filter for ``size`` keys, with one ``_set`` bitmask per ``_word``."""
    return (
        _with_bloom_bits(keys, keys.columns, size)
        .groupBy("_word")
        .agg(F.bit_or("_bits").alias("_set"))
    )


def except_distinct(incoming_df: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the distinct rows of ``incoming_df`` that are not in ``stored``.

    ``subtract`` would shuffle twice, first sending all duplicates of a row to one task. This uses
    a single aggregation, which removes duplicates map-side before the shuffle.
    """
    df = incoming_df.selectExpr("*", "false AS held").union(
        stored.selectExpr(*incoming_df.columns, "true")
    )
    grouped_df = df.groupBy(*incoming_df.columns).agg(F.bool_or("held").alias("held"))
    return grouped_df.filter("NOT held").drop("held")
