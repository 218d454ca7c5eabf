"""Helpers for joining team attributes to matches while keeping match rows narrow."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.operators.graph import build_node_id_mapper
from touchline.operators.matches import TEAM_ID_COLUMNS
from touchline.operators.skew import HeavyKeys
from touchline.sources.scratch import materialize


@dataclass(frozen=True)
class TeamNumbers:
    """Maps each team id in ``ids`` to a unique 64-bit surrogate key without a join."""

    ids: DataFrame
    number: Callable[[str], Column]

    @classmethod
    def of(cls, matches: DataFrame, teams: DataFrame | None = None) -> "TeamNumbers":
        """Build surrogate keys for the team ids in ``matches`` and, if given, ``teams``."""
        ids = matches.select(F.explode(F.array(*TEAM_ID_COLUMNS)).alias("team_id"))
        if teams is not None:
            ids = ids.unionByName(teams.select("team_id"))
        ids = materialize(ids.dropna().distinct())
        return cls(ids, build_node_id_mapper(ids, ["team_id"]))

    def replace(
        self, rows: DataFrame, columns: Sequence[str] = TEAM_ID_COLUMNS
    ) -> DataFrame:
        """Replace the team ids in ``columns`` with surrogate keys, preserving nulls."""
        return rows.withColumns(
            {c: F.when(F.isnotnull(c), self.number(c)) for c in columns}
        )

    def originals(self, key_col: str, id_col: str) -> DataFrame:
        """Return a lookup table from surrogate key (``key_col``) to team id (``id_col``)."""
        return self.ids.select(
            self.number("team_id").alias(key_col), F.col("team_id").alias(id_col)
        )


def with_team_values(
    matches: DataFrame, tables: Sequence[DataFrame], heavy_keys: HeavyKeys
) -> DataFrame:
    """Left-join matches to lookup tables that have one row per home team or per away team.

    Tables with the same join key are combined first, so matches are shuffled once per side.
    Materializing the combined lookup gives Spark its size, and matches are not shuffled at all if
    it is small enough to broadcast.
    """
    for join_key in TEAM_ID_COLUMNS:
        lookup, *other_lookups = (
            table for table in tables if join_key in table.columns
        )
        for other in other_lookups:
            lookup = lookup.join(other, join_key, "full")
        matches = heavy_keys.join(
            matches,
            materialize(lookup) if other_lookups else lookup,
            [join_key],
            "left",
        )
    return matches
