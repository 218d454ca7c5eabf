"""Export raw input files stored in the warehouse so that the file jobs can reprocess them."""

from pyspark.sql import DataFrame, SparkSession

from touchline import schemas
from touchline.sources import warehouse
from touchline.sources.folders import FolderError, validate_folders, has_data_files
from touchline.sources.line_tables import export_files, sort_by_file_order
from touchline.sources.scratch import scratch_folder


class InputExporter:
    """Exports line tables on demand to ``input_dir``, which defaults to a new scratch folder.

    Jobs that deduplicate by keeping the last line per id need an ``ordered`` export, which
    requires a sort.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        input_dir: str | None = None,
        ordered: bool = False,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._ordered = ordered
        self.input_dir = input_dir or scratch_folder(spark, "deliveries")

    def export_matches(self) -> str:
        """Write the match CSV files and return their folder."""
        lines = warehouse.read_match_lines(self._spark, self._data_dir)
        return self._export(lines, schemas.MATCH_FOLDER, schemas.MATCH_HEADER)

    def export_teams(self) -> str:
        """Write the team CSV files and return their folder."""
        lines = warehouse.read_team_lines(self._spark, self._data_dir)
        return self._export(lines, schemas.TEAM_FOLDER, schemas.TEAM_HEADER)

    def export_archive(self) -> str:
        """Write the archived team-season files and return their folder."""
        return self._export(
            warehouse.read_archive_lines(self._spark, self._data_dir), "archive"
        )

    def _export(self, lines: DataFrame, subdir: str, header: str | None = None) -> str:
        lines = sort_by_file_order(lines) if self._ordered else lines
        return export_files(lines, f"{self.input_dir}/{subdir}", header)


def export_deliveries(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Export the warehouse line tables to a new folder as match, team and archive files."""
    validate_folders(spark, inputs=[data_dir], outputs=[output_dir])
    if has_data_files(spark, output_dir):
        raise FolderError(f"output folder is not empty: {output_dir}")
    exporter = InputExporter(spark, data_dir, output_dir, ordered=True)
    exporter.export_matches()
    exporter.export_teams()
    exporter.export_archive()
