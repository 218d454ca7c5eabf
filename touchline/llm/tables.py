"""Helpers for reading the corpus tables, building row keys and joining results back."""

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.scratch import materialize_and_measure

BROADCAST_LIMIT_KEY = "spark.touchline.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20

# Estimated size of a key and a few numeric columns in a broadcast hash table.
ROW_BYTES = 128


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id``, ``embedding`` and ``label``."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by the empty string."""
    return F.coalesce(column, F.lit(""))


def text_digest() -> Column:
    """Return the first 16 bytes of the text's SHA-256 digest, or null for a null text."""
    return F.substring(F.unhex(F.sha2("text", 256)), 1, 16)


def row_key() -> Column:
    """Return a composite key of the id and text hash that sorts by id, nulls last."""
    return F.struct(
        F.isnull("doc_id").alias("unnamed"),
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
    )


def fold_id(num_folds: int) -> Column:
    """Return a deterministic fold in ``[0, num_folds)`` for holdout splits; null for a null id."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def temp_column_name() -> str:
    """Generate a temporary column name that cannot collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_derived_columns(
    df: DataFrame, expr: Column, build_columns: Callable[[Column], Mapping[str, Column]]
) -> DataFrame:
    """Evaluate ``expr`` once per row and add the columns that ``build_columns`` derives from it."""
    temp_col = temp_column_name()
    return (
        df.withColumn(temp_col, expr)
        .withColumns(dict(build_columns(F.col(temp_col))))
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_columns: Callable[[Column], Mapping[str, Column]],
) -> DataFrame:
    """Left join ``lookup_df`` on its first column and add columns derived from the matching row.

    ``build_columns`` receives that row's other columns as a struct, which is null if there is no
    match. The comparison with ``join_key`` is null-safe.
    """
    left_key = temp_column_name()
    right_key = temp_column_name()
    match_col = temp_column_name()
    key_col, *value_cols = lookup_df.columns
    packed = lookup_df.select(
        F.col(key_col).alias(right_key), F.struct(*value_cols).alias(match_col)
    )
    return (
        df.withColumn(left_key, join_key)
        .join(packed, F.col(left_key).eqNullSafe(F.col(right_key)), "left")
        .withColumns(dict(build_columns(F.col(match_col))))
        .drop(left_key, right_key, match_col)
    )


def broadcast_if_small(df: DataFrame, byte_count: int | None) -> DataFrame:
    """Add a broadcast hint if the size is within the limit; otherwise a join shuffles both sides.

    Results are far smaller than the texts they are joined to, so they are worth broadcasting above
    Spark's usual threshold. In a shuffle join, adaptive query execution handles skewed keys.
    """
    limit = int(
        df.sparkSession.conf.get(BROADCAST_LIMIT_KEY, str(DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(df) if (byte_count or 0) <= limit else df


def materialize_lookup_table(
    df: DataFrame, extra_row_bytes: Column | int = 0
) -> DataFrame:
    """Materialize the small side of a join, with a broadcast hint if it is small enough.

    ``extra_row_bytes`` is the size of each row's arrays and strings.
    """
    size = F.sum(F.lit(ROW_BYTES) + extra_row_bytes)
    materialized, metrics = materialize_and_measure(df, size=size)
    return broadcast_if_small(materialized, metrics["size"])


def broadcast_model(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size, using cloudpickle to include its code."""
    return spark.sparkContext.broadcast(_CloudpickleWrapper(model))


class _CloudpickleWrapper:
    def __init__(self, model: object):
        self.model = model

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.model),)
