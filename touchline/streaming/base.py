"""Shared streaming job infrastructure: checkpoint and table storage, and exactly-once batches."""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from touchline.session import changed_settings
from touchline.sources.keyed_table import KeyedTable
from touchline.sources.scratch import scratch_scope

# Results may arrive years late and still count, so state is never evicted and must be stored
# off-heap. These defaults apply unless the session overrides them.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_start_lock = Lock()


class StreamJob(ABC):
    """Base class for resumable jobs that store their checkpoints and tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by output name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current stored result."""

    def start(
        self, stream: DataFrame, num_partitions: int | None = None, **trigger_options
    ) -> list[StreamingQuery]:
        """Start or resume all queries, passing ``trigger_options`` to ``DataStreamWriter.trigger``.

        ``num_partitions`` sets the number of state partitions and cannot change after the first
        start. It defaults to the session's number of shuffle partitions.
        """
        conf = self.spark.conf
        queries = []
        # A query copies the session config on start, so the config can be restored right after.
        with _start_lock:
            settings = {
                key: conf.get(key, default)
                for key, default in STATE_STORE_CONFIG.items()
            }
            if num_partitions:
                settings["spark.sql.shuffle.partitions"] = num_partitions
            for name, writer in self.writers(stream).items():
                sink = writer.trigger(**trigger_options) if trigger_options else writer
                sink = sink.option(
                    "checkpointLocation", f"{self.folder}/checkpoints/{name}"
                )
                with changed_settings(self.spark, settings):
                    queries.append(sink.start())
        return queries

    def catch_up(self, stream: DataFrame, num_partitions: int | None = None) -> None:
        """Process all data that has arrived since the last run, then stop."""
        await_all(self.start(stream, num_partitions, availableNow=True))

    def table(
        self, name: str, schema: str, keys: Sequence[str] = (), **options
    ) -> KeyedTable:
        """Return a table in the job's folder that does not retain superseded micro-batches."""
        table_dir = f"{self.folder}/{name}"
        return KeyedTable(
            self.spark, table_dir, schema, keys, keep_history=False, **options
        )


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        running = queries
        while running:
            running = [
                query for query in running if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in queries:
            query.stop()


def for_each_batch(
    stream: DataFrame, batch_fn: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``batch_fn`` with each micro-batch's name and DataFrame.

    The name is stable across retries. Scratch tables created by ``batch_fn`` are removed after
    each call.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            batch_fn(f"micro-batch-{batch_id:08d}", batch_df)

    return stream.writeStream.outputMode("update").foreachBatch(process_batch)


def store_state_changes(
    table: KeyedTable, batch_name: str, batch_df: DataFrame
) -> None:
    """Apply the output of a stateful operator to a table.

    Spark commits the operator's state only when its output is consumed. If a retried batch was
    already stored before the job stopped, it is written to the noop sink to commit the state.
    """
    if table.has_batch(batch_name):
        batch_df.write.format("noop").mode("append").save()
    else:
        table.apply(batch_name, batch_df)


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a stream in update mode, emitting each row in the first micro-batch that has it.

    Unlike ``dropDuplicates``, this uses an aggregation, so heavily duplicated rows are combined
    map-side instead of in the single task that holds their state.
    """
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream.columns)
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )
