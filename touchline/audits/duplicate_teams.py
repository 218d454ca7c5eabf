"""Entity resolution for clubs whose statistics are split across multiple team ids."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.text import clean_name, normalize_id
from touchline.operators.connectivity import find_roots
from touchline.operators.matches import TEAM_ID_COLUMNS
from touchline.operators.ordered import first_row_per_group
from touchline.operators.similar_text import find_similar_texts
from touchline.operators.skew import HeavyKeys
from touchline.operators.team_seasons import mean_goals, compute_team_totals
from touchline.sources.scratch import materialize

MAX_NAME_EDITS = 2

_RIGHT_NAME_KEY = ["scope", "text_b"]


def find_similar_teams(teams: DataFrame) -> DataFrame:
    """Find pairs of teams in the same city with names within edit distance 2, ignoring case.

    Distinct names are compared first, then joined back to their teams. The number of pairs is
    quadratic in the teams sharing a name, so salting is based on the squared team count.
    """
    names = teams.select("team_id", clean_name("city"), clean_name("name"))
    names = names.toDF("team_id", "scope", "text").dropna()
    pair_counts = names.groupBy("scope", "text").agg(
        F.pow(F.count("*"), 2).alias("count")
    )
    heavy_keys = HeavyKeys.among(pair_counts, ["scope", "text"])
    left_teams = names.toDF("first", "scope", "text_a")
    right_teams = names.toDF("second", *_RIGHT_NAME_KEY)
    candidates = find_similar_texts(names, MAX_NAME_EDITS).join(
        left_teams, ["scope", "text_a"]
    )
    if heavy_keys:
        candidates = heavy_keys.partition(candidates, _RIGHT_NAME_KEY, heavy_keys.tasks)
    return (
        candidates.join(
            heavy_keys.replicate(right_teams, _RIGHT_NAME_KEY),
            heavy_keys.salted(_RIGHT_NAME_KEY),
        )
        .filter("edits > 0 OR first < second")
        .selectExpr(
            "least(first, second) AS team_a",
            "greatest(first, second) AS team_b",
            "scope AS city",
            "edits",
        )
    )


def resolve_club_identities(
    register: DataFrame, export: DataFrame, matches: DataFrame
) -> DataFrame:
    """Map each known team id and its variants to a canonical ``identity_id`` and name.

    An unknown id is a variant of a known id if they differ only in case or surrounding spaces. A
    renamed club keeps its id and is matched on both names. An id is treated as a duplicate of a
    club with more matches if they have shared a city, a league and a similar name, and their
    careers overlap by at most one season.

    Ids that have played each other are not merged unless one directly succeeds the other: the
    overlapping season ends one id's multi-season career and starts the other's.

    ``matches`` is scanned multiple times.
    """
    known_teams = register.withColumn("newest", F.lit(False))
    known_teams = materialize(
        known_teams.unionByName(export.withColumn("newest", F.lit(True)))
    )
    season_totals = materialize(compute_team_totals(matches))
    id_variants = materialize(_find_id_variants(season_totals, known_teams))
    registrations = materialize(
        known_teams.join(
            _summarize_careers(season_totals, id_variants), "team_id", "left"
        )
    )
    opponent_pairs = materialize(_get_opponent_pairs(matches, id_variants))
    links = materialize(_link_duplicate_registrations(registrations, opponent_pairs))
    roots = _undo_conflicting_merges(find_roots(links), links, opponent_pairs).toDF(
        "known_id", "original"
    )

    latest_names = first_row_per_group(
        registrations, ["team_id"], [F.desc("newest")]
    ).select("team_id", "name")
    latest_names = materialize(latest_names)
    return (
        latest_names.withColumn("known_id", F.col("team_id"))
        .unionByName(id_variants, allowMissingColumns=True)
        .join(roots, "known_id", "left")
        .select(
            "team_id", "name", F.coalesce("original", "known_id").alias("identity_id")
        )
        .join(latest_names.toDF("identity_id", "identity_name"), "identity_id")
        .select("team_id", "name", "identity_id", "identity_name")
    )


def aggregate_seasons_by_identity(
    register: DataFrame, export: DataFrame, matches: DataFrame
) -> DataFrame:
    """Aggregate season statistics by club identity. An unresolved id is its own identity."""
    return (
        compute_team_totals(matches)
        .join(resolve_club_identities(register, export, matches), "team_id", "left")
        .withColumn("identity_id", F.coalesce("identity_id", "team_id"))
        .groupBy("identity_id", "identity_name", "season")
        .agg(
            F.count("*").alias("ids_used"),
            F.sum("matches_played").alias("matches_played"),
            F.sum("total_goals").alias("total_goals"),
        )
        .select("*", mean_goals())
    )


def _find_id_variants(season_totals: DataFrame, known_teams: DataFrame) -> DataFrame:
    """Map unknown ids in the match data to the ``known_id`` with the same normalized form."""
    normalized_id = normalize_id("team_id").alias("folded")
    id_lookup = known_teams.groupBy(normalized_id).agg(
        F.min("team_id").alias("known_id")
    )
    unknown_ids = (
        season_totals.select("team_id")
        .distinct()
        .join(known_teams, "team_id", "left_anti")
    )
    return (
        unknown_ids.select("team_id", normalized_id)
        .join(id_lookup, "folded")
        .drop("folded")
    )


def _canonicalize_team_ids(
    df: DataFrame, id_variants: DataFrame, id_column: str
) -> DataFrame:
    joined = df.join(id_variants.toDF(id_column, "known_id"), id_column, "left")
    return joined.withColumn(id_column, F.coalesce("known_id", id_column)).drop(
        "known_id"
    )


def _get_opponent_pairs(matches: DataFrame, id_variants: DataFrame) -> DataFrame:
    """Return each distinct ``pair`` of opponent ids as a sorted array, excluding self-matches."""
    pairs = matches.select(*TEAM_ID_COLUMNS).distinct()
    for id_column in TEAM_ID_COLUMNS:
        pairs = _canonicalize_team_ids(pairs, id_variants, id_column)
    return (
        pairs.filter("home_team_id != away_team_id")
        .select(_pair(*TEAM_ID_COLUMNS))
        .distinct()
    )


def _pair(first: str, second: str) -> Column:
    return F.sort_array(F.array(first, second)).alias("pair")


def _summarize_careers(season_totals: DataFrame, id_variants: DataFrame) -> DataFrame:
    return (
        _canonicalize_team_ids(season_totals, id_variants, "team_id")
        .groupBy("team_id")
        .agg(
            F.sum("matches_played").alias("matches"),
            F.min("season").alias("debut"),
            F.max("season").alias("farewell"),
        )
    )


def _link_duplicate_registrations(
    registrations: DataFrame, opponent_pairs: DataFrame
) -> DataFrame:
    """Link each duplicate ``node`` to a ``leader`` that ranks higher by match count, then team id.

    Ids are compared only with the top-ranked team for each name, so the number of links is linear
    rather than quadratic in the teams sharing a name.
    """
    city, league, name = map(clean_name, ("city", "league", "name"))
    team_names = registrations.filter(city.isNotNull() & name.isNotNull()).select(
        F.struct(city.alias("city"), league.alias("league")).alias("scope"),
        name.alias("text"),
        F.expr(
            "struct(coalesce(matches, 0) AS matches, team_id, debut, farewell) AS club"
        ),
    )
    overlap_seasons = "least(club.farewell, original.farewell) - greatest(club.debut, original.debut) + 1"
    top_team_per_name = team_names.groupBy("scope", "text").agg(F.max("club"))
    candidates = (
        find_similar_texts(team_names, MAX_NAME_EDITS)
        .selectExpr(
            "scope",
            "edits",
            "stack(2, text_a, text_b, text_b, text_a) AS (text, similar)",
        )
        .join(
            top_team_per_name.toDF("scope", "similar", "original"), ["scope", "similar"]
        )
        .join(team_names, ["scope", "text"])
        .filter("club < original")
        .filter(f"club.matches = 0 OR {overlap_seasons} <= 1")
        .select("club", "original", "edits", _pair("club.team_id", "original.team_id"))
        .join(opponent_pairs.withColumn("met", F.lit(True)), "pair", "left")
        .filter(
            F.isnull("met")
            | _is_succeeded_by("original", "club")
            | _is_succeeded_by("club", "original")
        )
        .selectExpr("club.team_id AS node", "original", "edits", "met")
    )
    best_candidates = first_row_per_group(
        candidates, ["node"], ["edits", "met", F.desc("original")]
    )
    return best_candidates.selectExpr("node", "original.team_id AS leader")


def _is_succeeded_by(predecessor: str, successor: str) -> Column:
    return F.expr(
        f"{predecessor}.debut < {successor}.debut AND {predecessor}.farewell = {successor}.debut"
    )


def _undo_conflicting_merges(
    roots: DataFrame, links: DataFrame, opponent_pairs: DataFrame
) -> DataFrame:
    """Unmerge ids that were transitively linked to the same identity but have played each other."""
    members = materialize(roots.union(roots.select("leader", "leader")).distinct())
    conflicting_pairs = (
        opponent_pairs.join(links.select(_pair("node", "leader")), "pair", "left_anti")
        .selectExpr("pair", "pair[0] AS one", "pair[1] AS other")
        .join(members.toDF("one", "leader"), "one")
        .join(members.toDF("other", "leader"), ["other", "leader"])
    )
    conflicting_nodes = conflicting_pairs.select(
        F.explode("pair").alias("node")
    ).distinct()
    return roots.join(conflicting_nodes, "node", "left_anti")
