"""Detection of heavy keys, which have too many rows for one task, and salted joins on them.

Plain joins to the team dimension table need no salting: Spark broadcasts it when it is small, and
adaptive query execution (AQE) splits skewed partitions otherwise. AQE cannot split a window, or a
join with a pre-partitioned side, so those use :class:`HeavyKeys`.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP_LIMIT_KEY = "spark.touchline.maxGroupRows"
DEFAULT_GROUP_LIMIT = 200_000

# Any key outside the top 1,000 has under 0.1% of the rows, so it needs no skew handling.
MAX_HEAVY_KEYS = 1000

SALT_COLUMN = "_salt"


def get_group_limit(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(GROUP_LIMIT_KEY, str(DEFAULT_GROUP_LIMIT)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Estimate the tasks needed for ``row_count`` rows, capped at the shuffle partition count."""
    required_tasks = math.ceil(row_count / get_group_limit(spark))
    return max(
        1, min(required_tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


@dataclass(frozen=True)
class HeavyKeys:
    """The oversized groups of a table, identified by key hash.

    Hash collisions are safe: a non-skewed group treated as heavy still produces exact results.
    """

    hashes: tuple[int, ...] = ()
    tasks: int = 1

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_count: float = math.inf,
        patience: int = 1,
    ) -> "HeavyKeys":
        """Find keys in ``rows`` whose count exceeds the group limit multiplied by ``patience``.

        Pass a known ``row_count`` to skip the aggregation for tables too small to have such a key.
        """
        if row_count <= patience * get_group_limit(rows.sparkSession):
            return cls()
        return cls._above_limit(rows.groupBy(F.xxhash64(*keys)).count(), patience)

    @classmethod
    def among(cls, counts: DataFrame, keys: Sequence[str]) -> "HeavyKeys":
        """Find heavy keys from a precomputed ``count`` per group."""
        return cls._above_limit(counts.select(F.xxhash64(*keys), "count"))

    @classmethod
    def _above_limit(cls, hashed_counts: DataFrame, patience: int = 1) -> "HeavyKeys":
        spark = hashed_counts.sparkSession
        heavy_counts = dict(
            hashed_counts.filter(F.col("count") > patience * get_group_limit(spark))
            .orderBy(F.desc("count"))
            .take(MAX_HEAVY_KEYS)
        )
        return cls(
            tuple(heavy_counts), estimate_task_count(spark, sum(heavy_counts.values()))
        )

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def include(self, keys: Sequence[str]) -> Column:
        """Return a predicate that matches rows with a heavy key."""
        return F.xxhash64(*keys).isin(*self.hashes)

    def scatter(self, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Salt the rows of heavy groups.

        The salt is a hash of the row's values and input partition id, which also spreads exact
        duplicates. It is deterministic, so a retried task sends each row to the same partition.
        """
        if not self:
            return rows
        salt = F.pmod(F.hash(F.spark_partition_id(), *rows.columns), F.lit(self.tasks))
        return rows.withColumn(
            SALT_COLUMN, F.when(self.include(keys), salt).otherwise(0)
        )

    def partition(
        self, rows: DataFrame, keys: Sequence[str], num_partitions: int
    ) -> DataFrame:
        """Salt and repartition rows to a fixed partition count that a later join can rely on."""
        return self.scatter(rows, keys).repartition(num_partitions, *self.salted(keys))

    def replicate(self, lookup: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Replicate the rows of each heavy key once per salt value."""
        if not self:
            return lookup
        max_salt = F.when(self.include(keys), self.tasks - 1).otherwise(0)
        return lookup.withColumn(SALT_COLUMN, F.explode(F.sequence(F.lit(0), max_salt)))

    def salted(self, keys: Sequence[str]) -> list[str]:
        """Return the join keys, including the salt column if there are heavy keys."""
        return [*keys, SALT_COLUMN] if self else list(keys)

    def join(
        self,
        rows: DataFrame,
        lookup: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Join skewed ``rows`` to ``lookup`` using a salted inner, left, semi or anti join."""
        salted_rows = self.scatter(rows, keys)
        replicated = self.replicate(lookup, keys)
        return salted_rows.join(replicated, self.salted(keys), how).drop(SALT_COLUMN)


NO_HEAVY_KEYS = HeavyKeys()
