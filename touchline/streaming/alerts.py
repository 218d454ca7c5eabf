"""Streaming jobs that emit deduplicated reports and attendance record alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from touchline import schemas
from touchline.sources.scratch import materialize
from touchline.streaming.base import (
    StreamJob,
    deduplicate_stream,
    for_each_batch,
    store_state_changes,
)

_ALERT_SCHEMA = (
    "team_id string, received_at timestamp_ntz, attendance int, previous_record int"
)


class DistinctReportStream(StreamJob):
    """Appends distinct reports, keeping corrections and dropping duplicates or resends of any age."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.reports = self.table("reports", schemas.MATCH_VERSION_SCHEMA)

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        versions_df = stream.select("match_id", *schemas.REPORT_VALUE_COLUMNS)
        return {
            "reports": for_each_batch(deduplicate_stream(versions_df), self._append)
        }

    def result(self) -> DataFrame:
        return self.reports.read()

    def _append(self, batch_name: str, new_reports_df: DataFrame) -> None:
        store_state_changes(self.reports, batch_name, new_reports_df)


class AttendanceRecordStream(StreamJob):
    """Writes an alert whenever a delivery breaks a team's home attendance record.

    Reports must arrive in ``received_at`` order. The state for each team is only its latest
    delivery and the record before it, which also lets a delivery span two micro-batches.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.alerts = self.table("alerts", _ALERT_SCHEMA, ["team_id", "received_at"])
        self.last_deliveries = self.table(
            "last_deliveries", _ALERT_SCHEMA, ["team_id"], part_by="hash(team_id)"
        )

    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        attendance_df = stream.filter(
            "home_team_id IS NOT NULL AND attendance >= 0"
        ).selectExpr("home_team_id AS team_id", "received_at", "attendance")
        return {"alerts": for_each_batch(attendance_df, self._compare)}

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _compare(self, batch_name: str, attendance_df: DataFrame) -> None:
        """Upsert alerts for new attendance records and update each team's state.

        Reports are aggregated by delivery first, so the window sees one row per team and hour.
        """
        home_teams_df = attendance_df.select("team_id").distinct()
        state_df = self.last_deliveries.read(before=batch_name, matching=home_teams_df)
        team_window = Window.partitionBy("team_id").orderBy("received_at")
        previous_record = F.greatest(
            F.max("attendance").over(
                team_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.max("previous_record").over(team_window),
        )
        deliveries_df = materialize(
            state_df.withColumn("already_seen", F.col("attendance"))
            .unionByName(attendance_df, allowMissingColumns=True)
            .groupBy("team_id", "received_at")
            .agg(
                *(
                    F.max(n).alias(n)
                    for n in ("attendance", "previous_record", "already_seen")
                )
            )
            .withColumns(
                {
                    "previous_record": previous_record,
                    "next": F.lead("received_at").over(team_window),
                }
            )
            .filter("attendance > previous_record OR next IS NULL")
        )
        is_new_record = (
            "attendance > previous_record AND attendance IS DISTINCT FROM already_seen"
        )
        self.alerts.apply(batch_name, deliveries_df.filter(is_new_record))
        self.last_deliveries.apply(batch_name, deliveries_df.filter("next IS NULL"))
