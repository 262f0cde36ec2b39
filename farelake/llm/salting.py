"""Salted joins for skewed keys, without a separate pass to detect hot keys.

Each row is hashed to one of 64 salts. An aggregation, which combines hot keys map-side before its
shuffle, records each key's salts in a bitmask, and the other side is replicated for only those
salts. A rare key therefore adds no extra rows, while a hot key is spread over 64 tasks, which
adaptive query execution may split further. The input is read twice, so it should be materialized
or cheap to recompute.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_NUM_SALTS = 64


def with_totals(
    df: DataFrame,
    key: str,
    aggregations: Mapping[str, Column],
    *,
    dealt_by: str,
    having: str = "true",
) -> DataFrame:
    """Add per-key ``aggregations`` to each row, keeping only the keys that satisfy ``having``."""
    salted_df = _with_salt(df, dealt_by)
    agg_exprs = (
        expr.alias(name)
        for name, expr in {"salts": used_salts(), **aggregations}.items()
    )
    totals_df = salted_df.groupBy(key).agg(*agg_exprs)
    return salted_df.join(_explode_salts(totals_df.filter(having)), [key, "salt"]).drop(
        "salt"
    )


def join_salted(
    df: DataFrame, lookup_df: DataFrame, key: str, *, dealt_by: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join ``df`` to ``lookup_df``, salting on ``dealt_by``, which should vary within a key."""
    salted_df = _with_salt(df, dealt_by)
    matched_lookup_df = (
        salted_df.groupBy(key).agg(used_salts().alias("salts")).join(lookup_df, key)
    )
    return salted_df.join(_explode_salts(matched_lookup_df), [key, "salt"], how).drop(
        "salt"
    )


def join_salted_many_to_many(
    left_df: DataFrame, right_df: DataFrame, key: str, *, dealt_by: str
) -> DataFrame:
    """Inner join two DataFrames whose join key may be skewed on both sides.

    ``right_df`` must have a ``salts`` column holding the :func:`used_salts` of ``left_df``,
    computed by :func:`with_totals`.
    """
    return (
        _with_salt(left_df, dealt_by)
        .join(_explode_salts(right_df), [key, "salt"])
        .drop("salt")
    )


def used_salts() -> Column:
    """Return an aggregate expression for the bitmask of salts used by a key's rows."""
    return F.expr("bit_or(shiftleft(1L, salt))")


def _with_salt(df: DataFrame, dealt_by: str) -> DataFrame:
    return df.withColumn(
        "salt", F.pmod(F.xxhash64(dealt_by), F.lit(_NUM_SALTS)).cast("int")
    )


def _explode_salts(df: DataFrame) -> DataFrame:
    salt_values = F.expr(
        f"filter(sequence(0, {_NUM_SALTS - 1}), salt -> bit_get(salts, salt) = 1)"
    )
    return df.withColumn("salt", F.explode(salt_values)).drop("salts")
