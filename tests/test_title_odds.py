"""Compare simulated title odds with an exhaustive enumeration of remaining match outcomes."""

import math
from collections import Counter
from datetime import datetime
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.comparing import assert_rows_equal, fetch_sql_rows
from tests.warehouses import Report, Team, write_warehouse
from touchline.analytics.duckdb_sql import FINAL_STANDINGS
from touchline.models import title_trials
from touchline.models.queries import season_title_odds
from touchline.operators.skew import GROUP_LIMIT_KEY

AUTUMN = datetime(2019, 12, 31, 23, 59)
SPRING = datetime(2020, 1, 1)

# Wins, draws and losses before 1 January.
RECORDS = {"A": (1, 1, 0), "B": (0, 0, 1), "C": (0, 1, 0), "D": (0, 0, 0)}
REMAINING_MATCHES = ["BA", "BA", "BA", "CD", "DA", "CB"]


def enumerate_season_outcomes() -> tuple[Counter, Counter]:
    expected_points = Counter()
    title_probs = Counter()
    for outcomes in product(range(3), repeat=len(REMAINING_MATCHES)):
        points = Counter(
            {team: 3 * wins + draws for team, (wins, draws, _) in RECORDS.items()}
        )
        probability = 1.0
        for (home, away), outcome in zip(REMAINING_MATCHES, outcomes):
            weights = [
                1 + n_home + n_away
                for n_home, n_away in zip(RECORDS[home], RECORDS[away][::-1])
            ]
            probability *= weights[outcome] / sum(weights)
            points.update({home: (3, 1, 0)[outcome], away: (0, 1, 3)[outcome]})
        leaders = [team for team in points if points[team] == max(points.values())]
        title_probs.update({team: probability / len(leaders) for team in leaders})
        expected_points.update(
            {team: probability * total for team, total in points.items()}
        )
    return expected_points, title_probs


def test_title_odds_match_enumeration_and_are_independent_of_slicing(
    spark, tmp_path, configure
):
    reports = [
        Report("won", "A", "B", 2, 0, AUTUMN),
        Report("drawn", "C", "A", 1, 1, AUTUMN),
    ]
    reports += [
        Report(f"m{n}", *teams, 9, 0, SPRING)
        for n, teams in enumerate(REMAINING_MATCHES)
    ]
    reports.append(Report("cup", "A", "stranger", 5, 0, AUTUMN))
    data_dir = write_warehouse(tmp_path, reports, map(Team, RECORDS))
    rows, (expected_points, title_probs) = (
        season_title_odds(spark, data_dir).collect(),
        enumerate_season_outcomes(),
    )

    assert sorted(row[2:5] for row in rows) == [
        ("A", 4, 4),
        ("B", 0, 4),
        ("C", 1, 2),
        ("D", 0, 2),
    ]
    assert {row.team_id: row.expected_points for row in rows} == pytest.approx(
        expected_points
    )
    assert {row.team_id: row.title_chance for row in rows} == pytest.approx(
        title_probs, abs=0.025
    )
    configure({GROUP_LIMIT_KEY: 2})
    assert_rows_equal(season_title_odds(spark, data_dir), rows)


def test_title_odds_cover_all_teams_and_sum_to_one_per_league_season(spark, data_dir):
    rows = season_title_odds(spark, data_dir).collect()
    probability_sums = Counter()
    for row in rows:
        probability_sums[row.league, row.season] += row.title_chance
    expected_keys = fetch_sql_rows(
        data_dir, f"SELECT league, season, team_id FROM ({FINAL_STANDINGS})"
    )
    assert sorted(row[:3] for row in rows) == sorted(expected_keys)
    assert all(math.isclose(total, 1) for total in probability_sums.values())


@pytest.mark.parametrize("count", [2, 3, 9, 40, 41, 500])
@pytest.mark.parametrize(
    ("p_home", "p_draw"), [(0.4, 0.25), (0.7, 0.2), (0.5, 0.25), (0.01, 0.9)]
)
def test_pairing_is_sampled_once_from_binomial_distribution(
    monkeypatch, count, p_home, p_draw
):
    rng = np.random.default_rng(7)
    seeds = []
    make_rng = np.random.default_rng
    wins = rng.binomial(count, p_home, title_trials.NUM_TRIALS)
    draws = rng.binomial(count - wins, p_draw / (1 - p_home))
    max_points = 3 * np.maximum(wins, count - wins - draws) + draws

    monkeypatch.setattr(
        np.random, "default_rng", lambda seed: seeds.append(seed) or make_rng(seed)
    )
    pairing = {
        "league": "North",
        "season": 2020,
        "slice": 0,
        "seed": 7,
        "matches": count,
    }
    pairing |= {"p_home": p_home, "p_draw": p_draw}
    team_rows = [pairing | {"team_id": team, "at_home": team == "A"} for team in "AB"]
    (leaders_batch,) = title_trials.leaders(
        (3, 1), [pa.RecordBatch.from_pylist(team_rows)]
    )
    assert {row["trial"]: row["total"] for row in leaders_batch.to_pylist()} == dict(
        enumerate(max_points)
    )
    assert seeds == [7]
