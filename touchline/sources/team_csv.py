"""Read team files: CSV with a header line.

Fields may be quoted. Within quotes, a quote is escaped by doubling it or with a backslash, and a
backslash by doubling it. Spark's CSV parser supports only one of these escape styles at a time.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.functions.parsing import is_blank
from touchline.sources.line_tables import drop_headers
from touchline.sources.text_lines import skip_header_lines, read_lines

# Patterns for a field with its trailing comma, and for an escape sequence in a quoted field.
_FIELD_PATTERN = r'("(?:[^"\\]++|\\(?s:.)|"")*+"|[^,]*+),'
_ESCAPE_PATTERN = r'\\(["\\])|"(")'


def read_team_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse team files, skipping headers and blank lines."""
    return parse_team_fields(
        skip_header_lines(read_lines(spark, folder)).select("line")
    )


def parse_team_lines(lines_df: DataFrame) -> DataFrame:
    """Parse a line table like :func:`read_team_files`, keeping ``file_name`` and ``line_no``."""
    return parse_team_fields(drop_headers(lines_df))


def parse_team_fields(lines_df: DataFrame) -> DataFrame:
    """Replace each non-blank ``line`` with its parsed fields. Empty and missing fields are null."""
    fields = F.regexp_extract_all(
        F.concat("line", F.lit(",")), F.lit(_FIELD_PATTERN), 1
    )
    column_names = ["team_id", *schemas.TEAM_VALUE_COLUMNS]
    # The generator blocks predicate pushdown, so filters on the fields do not re-split the line.
    return (
        lines_df.filter(~is_blank("line"))
        .withColumn("line", F.explode(F.array(fields)))
        .withColumns(
            {
                name: _unquote(F.get("line", index))
                for index, name in enumerate(column_names)
            }
        )
        .drop("line")
    )


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"')
    unescaped = F.regexp_replace(
        F.substring(field, 2, F.length(field) - 2), _ESCAPE_PATTERN, "$1$2"
    )
    return (
        F.when(field.isin("", '""'), None).when(is_quoted, unescaped).otherwise(field)
    )
