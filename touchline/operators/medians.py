"""Exact medians from value counts.

Rows are first aggregated to one per group and distinct value, with map-side combining. The sort
size per task then depends on the values' cardinality (attendances, minutes), not on the row count.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Count the ``occurrences`` of each value within each group."""
    return df.groupBy(*keys, value_col).agg(F.count("*").alias("occurrences"))


def with_median(
    counts: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add each group's median of ``value_col`` to value counts, as a double in ``output_col``.

    Nulls are ignored; for an even count the median is the mean of the two middle values.
    """
    ordered_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight = F.when(F.isnotnull(value_col), F.col("occurrences"))
    running_total = F.sum(weight).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.sum(weight).over(group_window)
    is_middle = (2 * running_total >= total) & (2 * (running_total - weight) <= total)
    with_middle_values = counts.withColumn(
        output_col, F.when(is_middle, F.col(value_col).cast("double"))
    )
    return with_middle_values.withColumn(
        output_col, F.avg(output_col).over(group_window)
    )
