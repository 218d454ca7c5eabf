"""A keyed Parquet table that is updated by named, idempotent batches.

Parquet cannot be updated in place, and scanning a large table for a small batch is wasteful, so the
table is merge-on-read: a batch writes only its own rows, to ``batches/<number>-<name>``, and reads
merge them into one row per key. A batch is committed once Spark writes its success marker. Partial
batches are ignored, and replayed batches are detected by name. Concurrent writers are unsupported.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from touchline.sources.folders import (
    FolderError,
    find_paths,
    list_completed_subfolders,
    resolve_path,
)
from touchline.sources.parquet import COMPACT_WRITE_OPTIONS
from touchline.sources.sieve import Sieve

NUM_PARTITIONS = 16

_BATCH_NUMBER_COL = "_batch_number"
_DELETED_COL = "_deleted"
_PARTITION_COL = "_part"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table stored in ``folder``, empty until the first batch is applied.

    The latest row for each key wins, ordered by ``newest_by`` and then by batch number. A ``summed``
    table sums the rows instead and drops keys whose sums are all zero. A table without ``keys`` is
    append-only.

    ``part_by`` is an integer SQL expression over the keys, such as the season. It distributes the
    data over :data:`NUM_PARTITIONS` partitions, so lookups can prune partitions by key. A
    partitioned table can also be ``split_by`` a non-null boolean column, which lookups must then
    include. Each value maps to half of the partitions, and a filter on it scans only that half.

    Compaction is tiered: every ``snapshot_every`` batches are merged into a snapshot, the same
    number of snapshots into a larger one, and so on. This limits both read and write amplification.
    If ``keep_history`` is false, this instance deletes files it wrote once an earlier compaction
    has superseded them, and time travel is limited to the state before the latest batch.
    """

    spark: SparkSession
    folder: str
    schema: str
    keys: Sequence[str] = ()
    newest_by: Sequence[str] = ()
    summed: bool = False
    part_by: str | None = None
    snapshot_every: int = 24
    keep_history: bool = True
    split_by: str | None = None
    _known_batches: dict[str, int] = field(default_factory=dict, init=False, repr=False)
    _own_folders: set[str] = field(default_factory=set, init=False, repr=False)

    def read(
        self, before: str | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Return the current rows, or the table state ``before`` the named batch was applied.

        ``matching`` filters the result with a semi join. It holds a subset of the key columns,
        including those used by ``part_by``, and is evaluated twice.
        """
        batch_numbers = self._batch_numbers()
        folders = self._folders(0, batch_numbers.get(before, len(batch_numbers)))
        if matching is None or not folders:
            return self._visible(self._merged(self._load(folders), len(folders)))
        df = self._load(self._parts(folders, matching))
        df = df.join(matching, matching.columns, "left_semi")
        return self._visible(self._merged(df, len(folders)))

    def read_sifted(self, matching: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read`, but use a Bloom filter, so the result may include false positives.

        Stored rows are filtered without a shuffle, regardless of the number of lookup keys.
        ``matching`` is evaluated once: its partition ids are collected while the filter is built.
        """
        batch_numbers = self._batch_numbers()
        folders = self._folders(0, batch_numbers.get(before, len(batch_numbers)))
        if not folders:
            return self.read(before)
        schema = StructType.fromDDL(self.schema)
        observation = Observation()
        if self.part_by:
            matching = matching.observe(
                observation, F.collect_set(self._part()).alias(_PARTITION_COL)
            )
        key_cols = [
            F.col(name).cast(schema[name].dataType) for name in matching.columns
        ]
        bloom_filter = Sieve.of(matching.select(*key_cols), matching.columns)
        # Spark prunes empty stages from the plan, along with their observed metrics.
        partition_ids = (
            observation.get[_PARTITION_COL]
            if self.part_by and bloom_filter.key_count
            else []
        )
        candidates_df, _ = bloom_filter.split(
            self._load(self._parts(folders, matching, partition_ids))
        )
        return self._visible(self._merged(candidates_df, len(folders)))

    def read_where(self, condition: Column, lasting: bool = False) -> DataFrame:
        """Return the current rows that match a selective ``condition``.

        Only keys that have ever matched are merged. Set ``lasting`` if a matching row can only be
        updated or deleted by another matching row. All other rows can then be ignored, so the table
        is scanned once instead of twice.
        """
        folders = self._folders(0, len(self._batch_numbers()))
        df = self._load(folders)
        if self.keys and not self.summed and len(folders) > 1:
            filtered_df = df.filter(condition)
            df = (
                filtered_df
                if lasting
                else Sieve.of(filtered_df, self.keys).split(df)[0]
            )
        return self._visible(self._merged(df, len(folders))).filter(condition)

    def is_new(self) -> bool:
        """Return True if no batch has been applied yet."""
        return not self._batch_numbers()

    def has_batch(self, batch_name: str) -> bool:
        """Return True if the named batch has been applied."""
        return batch_name in self._batch_numbers()

    def apply(
        self, batch_name: str, df: DataFrame, delete_when: Column | None = None
    ) -> None:
        """Upsert ``df``, which must be unique by key. Reapplying a batch is a no-op.

        Rows that match ``delete_when`` are written as tombstones and delete their key.
        """
        if not re.fullmatch(r"[\w.-]+", batch_name, re.ASCII):
            raise ValueError(
                f"a batch name has only letters, digits, '_', '.' and '-': {batch_name!r}"
            )
        batch_numbers = self._batch_numbers()
        if batch_name in batch_numbers:
            return
        batch_number = len(batch_numbers)
        if batch_number and batch_number % self.snapshot_every == 0:
            self._take_snapshot(batch_number)
        is_deleted = F.lit(False) if delete_when is None else delete_when
        batch_df = df.select(
            *self._columns,
            F.lit(batch_number).alias(_BATCH_NUMBER_COL),
            is_deleted.alias(_DELETED_COL),
        )
        self._write(batch_df, self._batch_folder(batch_number, batch_name))

    def written_by(self, batch_name: str) -> DataFrame:
        """Return the rows written by an applied batch, excluding tombstones."""
        return self._visible(
            self._load(
                [self._batch_folder(self._batch_numbers()[batch_name], batch_name)]
            )
        )

    def effect_of(self, batch_name: str) -> DataFrame:
        """Return the table as of a batch, with its ``action`` per row: inserted, updated or kept."""
        batch_number = self._batch_numbers()[batch_name]
        prior_folders = self._folders(0, batch_number)
        batch_folders = [self._batch_folder(batch_number, batch_name)]
        if self.summed or not self.keys or len(prior_folders) != 1:
            return self._with_actions(
                self._load(prior_folders + batch_folders), batch_number
            )
        # Keys are unique within a folder, so only the keys in this batch need to be merged.
        batch_df = self._load(batch_folders)
        candidates_df, unmatched_df = Sieve.of(batch_df, self.keys).split(
            self._load(prior_folders)
        )
        unchanged_df = self._visible(unmatched_df).withColumn("action", F.lit("kept"))
        return self._with_actions(
            candidates_df.unionByName(batch_df), batch_number
        ).unionByName(unchanged_df)

    def _with_actions(self, df: DataFrame, batch_number: int) -> DataFrame:
        action = (
            F.when(F.col(f"after.{_BATCH_NUMBER_COL}") < batch_number, "kept")
            .when(~F.col(f"before.{_DELETED_COL}"), "updated")
            .otherwise("inserted")
        )
        previous_row = self._merged_row(F.col(_BATCH_NUMBER_COL) < batch_number)
        return (
            df.groupBy(*self.keys)
            .agg(
                previous_row.alias("before"),
                self._merged_row(F.lit(True)).alias("after"),
            )
            .select(*self.keys, "after.*", action.alias("action"))
            .filter(~F.col(_DELETED_COL))
            .select(*self._columns, "action")
        )

    @cached_property
    def _columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).fieldNames()

    def _batch_numbers(self) -> dict[str, int]:
        """Map committed batch names to their numbers.

        Committed batches are immutable, so after the first listing only the next number is checked.
        """
        known_batches = self._known_batches
        while folders := list_completed_subfolders(
            self.spark,
            f"{self.folder}/batches",
            f"{len(known_batches):08d}-" if known_batches else "",
        ):
            for batch_number, batch_name in (
                folder.split("-", 1) for folder in folders
            ):
                if (
                    int(batch_number) != len(known_batches)
                    or batch_name in known_batches
                ):
                    raise FolderError(
                        f"batches are missing or doubled in {self.folder}"
                    )
                known_batches[batch_name] = len(known_batches)
        return known_batches

    def _batch_folder(self, batch_number: int, batch_name: str) -> str:
        return f"{self.folder}/batches/{batch_number:08d}-{batch_name}"

    def _folders(self, start: int, end: int) -> list[str]:
        """Return the fewest snapshot and batch folders that cover batches ``[start, end)``.

        Snapshots are named ``<end>-<start>``, or just ``<end>`` if they start at 0.
        """
        snapshots = {}
        batch_names = list(self._known_batches)
        folders = []
        for name in list_completed_subfolders(self.spark, f"{self.folder}/snapshots"):
            snapshot_end, _, snapshot_start = name.partition("-")
            snapshots[int(snapshot_end)] = (
                int(snapshot_start or 0),
                f"{self.folder}/snapshots/{name}",
            )
        while end > start:
            single_batch = end - 1, self._batch_folder(end - 1, batch_names[end - 1])
            end, folder = snapshots.get(end, single_batch)
            folders.append(folder)
        return folders

    def _take_snapshot(self, end: int) -> None:
        span = self.snapshot_every
        while span > 1 and end % (span * self.snapshot_every) == 0:
            span *= self.snapshot_every
        folders = self._folders(end - span, end)
        if len(folders) == 1:
            return
        if not self.keep_history:
            for folder in self._own_folders - set(self._folders(0, end)):
                self._remove_rows(folder)
        merged_df = self._merged(self._load(folders), len(folders))
        if span == end:
            self._write(
                merged_df.filter(~F.col(_DELETED_COL)),
                f"{self.folder}/snapshots/{end:08d}",
            )
        else:
            self._write(
                merged_df, f"{self.folder}/snapshots/{end:08d}-{end - span:08d}"
            )

    def _remove_rows(self, folder: str) -> None:
        """Delete a folder's data files, keeping the success marker so replays are still detected."""
        self._own_folders.remove(folder)
        for path in find_paths(self.spark, folder, f"{{part-*,{_PARTITION_COL}=*}}"):
            file_system, hadoop_path = resolve_path(self.spark, path)
            file_system.delete(hadoop_path, True)

    def _merged(self, df: DataFrame, folder_count: int) -> DataFrame:
        if not self.keys or folder_count < 2:
            return df
        merged_df = df.groupBy(*self.keys).agg(
            self._merged_row(F.lit(True)).alias("row")
        )
        return merged_df.select(*self.keys, "row.*")

    def _merged_row(self, condition: Column) -> Column:
        """Aggregate a key's rows that match ``condition`` into a struct of the non-key columns."""
        value_cols = [name for name in self._columns if name not in self.keys]
        if self.summed:
            sums = [
                F.zeroifnull(F.sum(F.when(condition, F.col(name))))
                for name in value_cols
            ]
            is_deleted = ~reduce(or_, (total != 0 for total in sums))
            row = F.struct(
                *(s.alias(n) for s, n in zip(sums, value_cols)),
                is_deleted.alias(_DELETED_COL),
            )
        else:
            sort_key = F.when(condition, F.struct(*self.newest_by, _BATCH_NUMBER_COL))
            row = F.max_by(F.struct(*value_cols, _DELETED_COL), sort_key)
        return row.withField(_BATCH_NUMBER_COL, F.max(_BATCH_NUMBER_COL))

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.filter(~F.col(_DELETED_COL)).select(*self._columns)

    def _part(self) -> Column:
        partition_id = F.zeroifnull(F.pmod(F.expr(self.part_by), F.lit(NUM_PARTITIONS)))
        if self.split_by:
            # The split column is encoded in the partition id (odd means true) instead of stored.
            partition_id = (
                2 * partition_id + F.col(self.split_by).cast("int")
            ) % NUM_PARTITIONS
        return partition_id.alias(_PARTITION_COL)

    def _parts(
        self,
        folders: list[str],
        matching: DataFrame,
        partition_ids: list[int] | None = None,
    ) -> list[str]:
        """Return the partition paths for ``matching``, scanning it if ``partition_ids`` is None."""
        if not self.part_by:
            return folders
        if partition_ids is None:
            partition_ids = [
                row[0] for row in matching.select(self._part()).distinct().collect()
            ]
        pattern = f"{_PARTITION_COL}={{{','.join(map(str, partition_ids))}}}"
        return [
            path
            for folder in folders
            for path in find_paths(self.spark, folder, pattern)
        ]

    def _load(self, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, {_BATCH_NUMBER_COL} int, {_DELETED_COL} boolean"
        if self.split_by and folders:
            # These options enable partition discovery across multiple batch folders.
            reader = self.spark.read.options(
                basePath=self.folder, ignoreInvalidPartitionPaths=True
            )
            df = reader.schema(f"{schema}, {_PARTITION_COL} int").parquet(*folders)
            return df.withColumn(self.split_by, F.col(_PARTITION_COL) % 2 == 1).drop(
                _PARTITION_COL
            )
        reader = self.spark.read.schema(schema)
        df = reader.option("recursiveFileLookup", "true").parquet(*folders)
        return df if folders else df.limit(0)

    def _write(self, df: DataFrame, folder: str) -> None:
        writer = df.write
        if self.part_by:
            stored_cols = [name for name in df.columns if name != self.split_by]
            sorted_df = df.select(*stored_cols, self._part()).sortWithinPartitions(
                _PARTITION_COL, *self.keys
            )
            writer = sorted_df.write.partitionBy(_PARTITION_COL).option(
                "partitionOverwriteMode", "static"
            )
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.options(**COMPACT_WRITE_OPTIONS).mode("overwrite").parquet(folder)
        self._own_folders.add(folder)
