"""The shared text file reader used by all format-specific parsers.

Lines end in LF or CRLF. All other content is preserved, except for a byte order mark at the start
of a file. Spark's CSV reader is unsuitable: it treats the first non-blank line as the header and
drops lines that consist of control characters.

Files remain splittable and no shuffle is needed. Each input split is read by its own task, so the
first line of a file is the first row of the task whose split starts at byte 0.
"""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.sources.folders import FILE_STREAM_OPTIONS

_READ_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# The lower bits of monotonically_increasing_id hold the row index within a task.
_ROW_BITS = 33


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder recursively as ``file_name``, ``split_start``, ``line`` and ``split_row``."""
    return add_split_row_number(
        _rebind_to_session(
            spark,
            _create_scan_session(spark).read.options(**_READ_OPTIONS).text(folder),
        )
    )


def watch_lines(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """Stream lines like :func:`read_lines`. Call :func:`add_split_row_number` per micro-batch."""
    reader = _create_scan_session(spark).readStream.options(
        **FILE_STREAM_OPTIONS | _READ_OPTIONS | options
    )
    return _rebind_to_session(spark, reader.text(folder))


def add_split_row_number(lines_df: DataFrame) -> DataFrame:
    """Add a zero-based ``split_row``. The input must come directly from the file scan."""
    return lines_df.withColumn("split_row", row_index_in_task())


def skip_header_lines(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of every file, regardless of its content."""
    return lines_df.filter("split_start > 0 OR split_row > 0")


def row_index_in_task() -> Column:
    """Return the zero-based index of each row within its task."""
    return F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)


def _create_scan_session(spark: SparkSession) -> SparkSession:
    """Clone the session, raising the file open cost so that each task reads a single split."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    split_bytes = session.conf.get("spark.sql.files.maxPartitionBytes")
    session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    session.conf.unset("spark.sql.files.maxPartitionNum")
    return session


def _rebind_to_session(spark: SparkSession, text_df: DataFrame) -> DataFrame:
    """Rebind the scan to the caller's session, preserving the scan session's file settings."""
    value = F.col("value")
    view_name = f"lines_{uuid4().hex}"
    line = F.when(value.endswith("\r"), F.left(value, F.length(value) - 1)).otherwise(
        value
    )
    lines_df = text_df.select("_metadata.file_name", "_metadata.file_block_start", line)
    lines_df.toDF("file_name", "split_start", "line").createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
