"""Team profiles fitted to match scores: playing style clusters and scoring trends."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.models.goals import has_plausible_scores
from touchline.operators.matches import explode_appearances
from touchline.operators.team_seasons import compute_team_totals
from touchline.sources.scratch import materialize_and_measure

STYLE_FEATURES = ["avg_scored", "avg_conceded"]

# K-means can converge to a poor local optimum. Retry with a new seed while the within-cluster
# variance exceeds this fraction of the total.
_GOOD_FIT_THRESHOLD = 0.4
_MAX_INITIALIZATIONS = 5

_EPSILON = 1e-9


def cluster_playing_styles(
    matches: DataFrame, num_clusters: int = 4, min_matches: int = 10
) -> DataFrame:
    """Cluster teams by mean goals scored and conceded; cluster 0 has the best goal difference."""
    features, metrics = materialize_and_measure(
        explode_appearances(matches.filter(has_plausible_scores()))
        .groupBy("team_id")
        .agg(
            F.count("*").alias("matches"),
            F.avg("goals").alias("avg_scored"),
            F.avg("goals_against").alias("avg_conceded"),
        )
        .filter(F.col("matches") >= min_matches)
        .drop("matches"),
        scatter=F.count("*") * (F.var_pop("avg_scored") + F.var_pop("avg_conceded")),
    )
    if not metrics["scatter"]:
        return features.withColumn("cluster_id", F.lit(0))
    vectors = VectorAssembler(inputCols=STYLE_FEATURES, outputCol="features").transform(
        features
    )
    model = _fit_clusters(
        vectors, num_clusters, good_cost=_GOOD_FIT_THRESHOLD * metrics["scatter"]
    )
    goal_deficits = [conceded - scored for scored, conceded in model.clusterCenters()]
    ranked_clusters = sorted(range(len(goal_deficits)), key=goal_deficits.__getitem__)
    cluster_id = (
        F.array_position(F.lit(ranked_clusters), F.col("prediction")) - 1
    ).cast("int")
    return model.transform(vectors).select(
        *features.columns, cluster_id.alias("cluster_id")
    )


def fit_scoring_trends(matches: DataFrame, min_seasons: int = 3) -> DataFrame:
    """Fit a least-squares regression of goals on season per team and project the next season.

    Each appearance is one observation. Season totals suffice because x is constant within a season.
    """
    team_window = Window.partitionBy("team_id")
    played = F.col("matches_played")
    goals = F.col("total_goals")
    # Offset seasons from the team's latest to keep the values small and the sums exact.
    season_totals = compute_team_totals(matches).withColumn(
        "x", F.col("season") - F.max("season").over(team_window)
    )
    x, count = F.col("x"), F.sum(played)
    mean_x = F.sum(played * x) / count
    mean_goals = F.sum(goals) / count
    covariance = F.sum(goals * x) / count - mean_x * mean_goals
    slope = F.try_divide(covariance, F.sum(played * x * x) / count - mean_x * mean_x)
    return (
        season_totals.groupBy("team_id")
        .agg(
            F.count("*").cast("int").alias("seasons"),
            _snap_to_zero(slope).alias("slope"),
            (F.max("season") + 1).alias("next_season"),
            _snap_to_zero(mean_goals + slope * (1 - mean_x)).alias(
                "projected_avg_goals"
            ),
        )
        .filter(F.col("seasons") >= min_seasons)
    )


def _fit_clusters(
    vectors: DataFrame, num_clusters: int, good_cost: float
) -> KMeansModel:
    models = []
    for seed in range(_MAX_INITIALIZATIONS):
        models.append(
            KMeans(k=num_clusters, seed=seed, maxIter=100, tol=1e-3).fit(vectors)
        )
        if models[-1].summary.trainingCost <= good_cost:
            break
    return min(models, key=lambda model: model.summary.trainingCost)


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
