"""Write Parquet result tables in overwrite mode."""

from pyspark.sql import DataFrame

# Team ids are long and repeat far apart. By default, Parquet falls back from dictionary to plain
# encoding when a column's dictionary reaches 1 MB or its first 20,000 values are mostly distinct,
# and then stores the full id in every row.
COMPACT_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.dictionary.page.size": str(16 << 20),
    "parquet.page.size": str(8 << 20),
    "parquet.page.row.count.limit": "200000",
}


def overwrite_table(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite the table in ``folder`` with ``df`` and return the stored table."""
    df.write.options(**COMPACT_WRITE_OPTIONS).mode("overwrite").parquet(folder)
    return _read_written_table(df, folder)


def overwrite_partitioned_table(
    df: DataFrame, folder: str, partition_col: str, keep_other_parts: bool = False
) -> DataFrame:
    """Overwrite a table partitioned by ``partition_col`` and return the stored table.

    ``keep_other_parts`` enables dynamic partition overwrite, preserving partitions absent from
    ``df``. The rebalance hint coalesces small partitions and splits skewed ones across tasks.
    """
    (
        df.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic" if keep_other_parts else "static")
        .partitionBy(partition_col)
        .parquet(folder)
    )
    return _read_written_table(df, folder)


def _read_written_table(df: DataFrame, folder: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(folder).select(*df.columns)
