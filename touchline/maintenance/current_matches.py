"""A keyed table holding the latest record for each match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline import schemas
from touchline.operators.matches import get_latest_reports
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.scratch import materialize_counted
from touchline.sources.sieve import Sieve

MATCH_LAYOUT = {
    "keys": ["match_id"],
    "newest_by": ["received_at"],
    "part_by": "hash(match_id)",
}


def get_match_table(spark: SparkSession, table_dir: str) -> KeyedTable:
    """Return the table of current matches stored in ``table_dir``."""
    return KeyedTable(spark, table_dir, schemas.MATCH_RESULTS_SCHEMA, **MATCH_LAYOUT)


def upsert_reports(table: KeyedTable, batch: str, reports: DataFrame) -> None:
    """Upsert the batch's latest report for each match, without reading the table.

    The latest record, including its nulls, is resolved on read, so batches may arrive in any order.
    """
    table.apply(batch, get_latest_reports(reports))


def get_signed_changes(table: KeyedTable, batch: str) -> DataFrame:
    """Return an applied batch's changelog: ``sign`` is 1 for upserted rows, -1 for replaced rows."""
    incoming = table.written_by(batch)
    existing, existing_count = materialize_counted(
        table.read_sifted(incoming.select("match_id"), batch)
    )
    if not existing_count:
        return incoming.withColumn("sign", F.lit(1))
    update_candidates, inserts = Sieve.of(existing, ["match_id"]).split(incoming)
    return (
        update_candidates.select("match_id", F.struct("*").alias("new"))
        .join(
            existing.select("match_id", F.struct("*").alias("old")), "match_id", "left"
        )
        .filter("old IS NULL OR old.received_at <= new.received_at")
        .selectExpr("stack(2, new, 1, old, -1) AS (report, sign)")
        .filter("report IS NOT NULL")
        .select("report.*", "sign")
        .unionByName(inserts.withColumn("sign", F.lit(1)))
    )
