"""Running totals, ranks and order statistics for groups too large for one task.

A window partitioned by the group key sends the whole group to one task, and a single month, route
or trip key may hold a third of all rows. To avoid this skew, each group is split into consecutive
blocks in sort order. One window runs within each block, and a second window over one summary row
per block computes the block offsets. The results are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelake.operators.joins import join_null_safe
from farelake.sources.scratch import snapshot

_BLOCK = "_block"
_BLOCKS_PER_E_FOLD = 1024


def cumulative_counts(
    counts_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add the per-key running sum ``<weight>_upto``, ordered by value, and the total ``<weight>_total``.

    ``counts_df`` must have one row per key and ``value_col``, a finite, non-negative number. Blocks
    are log-scaled, each spanning about 0.1% of the value, so the number per key is bounded.
    """
    block_id = F.floor(F.log1p(value_col) * _BLOCKS_PER_E_FOLD)
    binned_df = counts_df.withColumn(_BLOCK, block_id)
    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        binned_df.groupBy(*keys, _BLOCK)
        .agg(*(F.sum(weight).alias(weight) for weight in weight_cols))
        .select(
            *keys,
            _BLOCK,
            *(
                F.sum(weight).over(preceding_window).alias(f"{weight}_before")
                for weight in weight_cols
            ),
            *(
                F.sum(weight).over(full_window).alias(f"{weight}_total")
                for weight in weight_cols
            ),
        )
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(value_col)
    block_window = block_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_totals = {
        f"{weight}_upto": F.zeroifnull(f"{weight}_before")
        + F.sum(weight).over(block_window)
        for weight in weight_cols
    }
    return (
        join_null_safe(binned_df, offsets_df, [*keys, _BLOCK], "inner")
        .withColumns(running_totals)
        .drop(_BLOCK, *(f"{weight}_before" for weight in weight_cols))
    )


def order_statistics(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    get_positions: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Return each key's row count ``n`` and its values at the given 1-based positions in ascending order.

    ``get_positions`` maps the row count to one position per output column. Equal values are
    pre-aggregated, so the shuffle size depends on the number of distinct values rather than rows.
    """
    counts_df = df.groupBy(*keys, value_col).agg(F.count("*").alias("n"))
    last_position = F.col("n_upto")
    first_position = last_position - F.col("n") + 1
    agg_exprs = (
        F.max(
            F.when(position.between(first_position, last_position), F.col(value_col))
        ).alias(name)
        for name, position in get_positions(F.col("n_total")).items()
    )
    cumulative_df = cumulative_counts(counts_df, keys, value_col, ["n"])
    return cumulative_df.groupBy(*keys).agg(F.max("n_total").alias("n"), *agg_exprs)


def with_position_and_next(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], next_of: str
) -> DataFrame:
    """Add a 1-based row number per key (``position``) and the lead of ``next_of`` (``next_value``).

    ``next_of`` must name a column without nulls.
    Blocks are range partitions, which are balanced regardless of skew. Their boundaries are
    sampled, so the blocks are materialized to keep them consistent across later stages.
    """
    partitioned_df = df.repartitionByRange(*keys, *order_by).withColumn(
        _BLOCK, F.spark_partition_id()
    )
    block_window = Window.partitionBy(*keys, _BLOCK).orderBy(*order_by)
    value = F.col(next_of)
    numbered_df = snapshot(
        partitioned_df.withColumns(
            {
                "position": F.row_number().over(block_window),
                "next_value": F.lead(value).over(block_window),
            }
        )
    )

    key_window = Window.partitionBy(*keys).orderBy(_BLOCK)
    boundaries_df = (
        numbered_df.groupBy(*keys, _BLOCK)
        .agg(
            F.count("*").alias("_size"),
            F.max(F.when(F.col("position") == 1, value)).alias("_head"),
        )
        .withColumns(
            {
                "_before": F.sum("_size").over(
                    key_window.rowsBetween(Window.unboundedPreceding, -1)
                ),
                "_following": F.lead("_head").over(key_window),
            }
        )
        .filter("_before IS NOT NULL OR _following IS NOT NULL")
    )
    is_last_in_block = F.col("position") == F.col("_size")
    joined_df = join_null_safe(
        numbered_df, boundaries_df, [*keys, _BLOCK], "left"
    ).withColumns(
        {
            "position": F.zeroifnull("_before") + F.col("position"),
            "next_value": F.when(is_last_in_block, F.col("_following")).otherwise(
                F.col("next_value")
            ),
        }
    )
    return joined_df.select(*df.columns, "position", "next_value")
