"""Skew-aware window operations that stay parallel when one group holds a large share of the rows."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from touchline.functions.scoring import checked_int_count
from touchline.operators.skew import HeavyKeys, get_group_limit
from touchline.sources.scratch import materialize, release

SortOrder = Sequence[Column | str]

SLICE_COLUMN = "_slice"
_CARRY_COLUMN = "_carried"
_BLOCK_COLUMN = "_block"


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    n: int,
    position_col: str = "position",
) -> DataFrame:
    """Return the top ``n`` rows of each group, with a 1-based row number in ``position_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per
    group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(position_col, row_number).filter(F.col(position_col) <= n)


def first_row_per_group(
    rows: DataFrame, keys: Sequence[str], order: SortOrder
) -> DataFrame:
    """Return the first row of each group according to ``order``."""
    return top_n_per_group(rows, keys, order, 1, "_position").drop("_position")


def with_row_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    output_col: str,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group as the int column ``output_col``."""
    numbered = with_running_totals(
        rows, keys, order, {output_col: F.lit(1)}, heavy=heavy
    )
    return numbered.withColumn(output_col, checked_int_count(F.col(output_col)))


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Column],
    post_transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    heavy: HeavyKeys | None = None,
) -> DataFrame:
    """Add a per-group running total of each non-null measure, including the current row.

    Non-skewed groups use a plain window. Only heavy groups are materialized and range-partitioned
    into slices, which are summed in parallel and offset by the totals of the preceding slices.

    ``heavy`` identifies the values of the first key whose groups may be oversized. If omitted, they
    are detected from ``rows``; pass them from a cheaper source if ``rows`` is expensive to compute.

    ``post_transform`` is a further per-group transformation. It is applied to heavy and non-skewed
    groups separately, so the already partitioned non-skewed groups are not shuffled again.
    """
    if heavy is None:
        heavy = HeavyKeys.find(rows, keys[:1])
    if not heavy:
        return post_transform(_running_sum_within_groups(rows, keys, order, measures))
    is_heavy = heavy.include(keys[:1])
    non_skewed = _running_sum_within_groups(
        rows.filter(~is_heavy), keys, order, measures
    )
    heavy_rows = materialize(rows.filter(is_heavy))
    sliced = cut_into_slices(heavy_rows, [*keys, *order], heavy.tasks)
    release(heavy_rows)
    return post_transform(non_skewed).unionByName(
        post_transform(_running_sum_across_slices(sliced, keys, order, measures))
    )


def cut_into_slices(rows: DataFrame, order: SortOrder, slices: int) -> DataFrame:
    """Range-partition rows by ``order`` into roughly equal slices and add an ascending slice id.

    Range boundaries are sampled, so the result is materialized to keep slices stable across reads.
    """
    partitioned = rows.repartitionByRange(slices, *order)
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def with_lookback(
    rows: DataFrame,
    keys: Sequence[str],
    position_col: str,
    max_lookback: int,
    build_columns: Callable[[WindowSpec], Mapping[str, Column]],
) -> DataFrame:
    """Add window columns that read at most ``max_lookback`` preceding rows within each group.

    Groups are split into blocks by the row number in ``position_col``. The trailing rows of each
    block are replicated into the next, so blocks can be processed by separate tasks.
    """
    block_size = F.lit(max(get_group_limit(rows.sparkSession), max_lookback))
    current_block = F.call_function("div", F.col(position_col), block_size)
    next_block = F.call_function("div", F.col(position_col) + max_lookback, block_size)
    window = Window.partitionBy(*keys, _BLOCK_COLUMN).orderBy(position_col)
    return (
        rows.withColumn(_BLOCK_COLUMN, F.explode(F.sequence(current_block, next_block)))
        .withColumns(dict(build_columns(window)))
        .filter(F.col(_BLOCK_COLUMN) == current_block)
        .drop(_BLOCK_COLUMN)
    )


def _running_sum_within_groups(
    rows: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return rows.withColumns(
        {name: F.sum(expr).over(window) for name, expr in measures.items()}
    )


def _running_sum_across_slices(
    sliced: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    measures: Mapping[str, Column],
) -> DataFrame:
    prior_slices = (
        Window.partitionBy(*keys)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offset_cols = [
        F.coalesce(F.sum(name).over(prior_slices), F.lit(0)).alias(name)
        for name in measures
    ]
    # Struct equality is null-safe, so groups with a null key still join to their offsets.
    slice_key = F.struct(*keys, SLICE_COLUMN)
    slice_offsets = (
        sliced.groupBy(*keys, SLICE_COLUMN)
        .agg(*(F.sum(expr).alias(name) for name, expr in measures.items()))
        .select(
            slice_key.alias("_slice_key"), F.struct(*offset_cols).alias(_CARRY_COLUMN)
        )
    )
    return (
        _running_sum_within_groups(sliced, [*keys, SLICE_COLUMN], order, measures)
        .join(slice_offsets, slice_key == F.col("_slice_key"))
        .withColumns(
            {name: F.col(name) + F.col(_CARRY_COLUMN)[name] for name in measures}
        )
        .drop(SLICE_COLUMN, "_slice_key", _CARRY_COLUMN)
    )
