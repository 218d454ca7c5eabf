"""Line tables store raw text files in the warehouse as ``file_name, line_no, line`` rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.ordered import with_running_totals
from touchline.sources.text_lines import read_lines, row_index_in_task


def import_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder's text files into a line table, preserving headers and blank lines."""
    lines_df = read_lines(spark, folder)
    order_cols = ["split_start", "split_row"]
    numbered_df = with_running_totals(
        lines_df, ["file_name"], order_cols, {"line_no": F.lit(1)}
    )
    return numbered_df.select("file_name", "line_no", "line")


def drop_headers(lines_df: DataFrame) -> DataFrame:
    """Drop the first line of every file, regardless of its content."""
    return lines_df.filter(F.col("line_no") != 1)


def sort_by_file_order(lines_df: DataFrame) -> DataFrame:
    """Sort a line table so that an export preserves line order across its output files."""
    return lines_df.orderBy("file_name", "line_no")


def export_files(
    lines_df: DataFrame,
    folder: str,
    header: str | None = None,
    lines_per_file: int = 10**9,
) -> str:
    """Export a line table to a new folder as text files that the file jobs can reprocess.

    Each task writes the lines it reads, so there is no shuffle and a large delivery is split into
    many files. The source headers are dropped and each output file starts with ``header``. For
    headerless formats, each file starts with a blank line instead. This and the CRLF line endings
    stop readers from mistaking line content for a byte order mark or a line break.
    """
    data_df = lines_df if header is None else drop_headers(lines_df)
    is_first_line = row_index_in_task() % lines_per_file == 0
    output_lines = F.when(
        is_first_line, F.array(F.lit(header or ""), "line")
    ).otherwise(F.array("line"))
    writer = (
        data_df.select("line", output_lines.alias("lines"))
        .select(F.explode("lines"))
        .write
    )
    writer.options(maxRecordsPerFile=lines_per_file + 1, lineSep="\r\n").text(folder)
    return folder
