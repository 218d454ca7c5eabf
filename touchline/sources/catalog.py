"""External tables for querying the report's files with SQL. Dropping a table keeps its files.

The tables are intended for inspection. They use Spark's CSV reader, which differs from the jobs'
own readers on blank first lines, lines of control characters and doubled quotes.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from touchline import schemas
from touchline.sources.folders import resolve_path

_TEAM_OPTIONS = {"escape": "\\", "header": "true", "recursiveFileLookup": "true"}
# The format is unquoted, so disable quoting by using a line terminator as the quote character.
_TEAM_SEASON_OPTIONS = {"sep": "\t", "quote": "\r", "recursiveFileLookup": "true"}


@dataclass(frozen=True)
class ReportTables:
    """The report's three external tables; the table name ``prefix`` may include a database."""

    spark: SparkSession
    prefix: str = ""

    def register_team_seasons(self, folder: str) -> DataFrame:
        """Register ``team_seasons`` over TSV files; string columns keep invalid numbers visible."""
        return self._register(
            "team_seasons",
            folder,
            "csv",
            schemas.TEAM_SEASON_TEXT_SCHEMA,
            _TEAM_SEASON_OPTIONS,
        )

    def register_teams(self, folder: str) -> DataFrame:
        """Register ``team_export`` over quoted CSV files."""
        return self._register(
            "team_export", folder, "csv", schemas.TEAMS_SCHEMA, _TEAM_OPTIONS
        )

    def register_summary(self, folder: str) -> DataFrame:
        """Register ``league_summary`` over the published JSON Lines files."""
        return self._register(
            "league_summary", folder, "json", schemas.LEAGUE_SUMMARY_SCHEMA, {}
        )

    def drop_all(self) -> None:
        """Drop the three tables from the catalog without deleting their files."""
        for name in ("team_seasons", "team_export", "league_summary"):
            self._drop(self.prefix + name)

    def _register(
        self,
        name: str,
        folder: str,
        file_format: str,
        schema: str,
        options: Mapping[str, str],
    ) -> DataFrame:
        table = self.prefix + name
        self._drop(table)
        location = resolve_path(self.spark, folder)[1].toString()
        return self.spark.catalog.createTable(
            table, location, file_format, StructType.fromDDL(schema), **options
        )

    def _drop(self, table: str) -> None:
        if not self.spark.catalog.tableExists(table):
            return
        if self.spark.catalog.getTable(table).tableType != "EXTERNAL":
            raise ValueError(
                f"{table} is not an external table; choose another table prefix"
            )
        self.spark.sql("DROP TABLE IDENTIFIER(:table)", args={"table": table})


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[ReportTables]:
    """Yield uniquely prefixed report tables, dropped on exit. Their DataFrames remain readable."""
    tables = ReportTables(spark, f"touchline_{uuid4().hex}_")
    try:
        yield tables
    finally:
        tables.drop_all()
