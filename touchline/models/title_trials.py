"""Monte Carlo simulation of a season's remaining matches, run in tasks on rows sorted by Spark."""

import math
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa

# The standard error of a title probability is at most 0.008.
NUM_TRIALS = 4096
ALL_TRIALS = -1

# Up to this many meetings, points fit in a byte and NumPy uses inverse transform sampling.
_MAX_TABULATED_MEETINGS = 40

# Limit on simulated pairings cached for their second team. Cache misses are simulated again.
_MAX_CACHED_PAIRINGS = 8192

_COUNTS = np.arange(_MAX_TABULATED_MEETINGS + 1)
_BINOMIAL_COEFFICIENTS = np.array(
    [[math.comb(n, k) for k in _COUNTS] for n in _COUNTS], float
)

OUTPUT_SCHEMA = pa.schema(
    {
        "league": pa.string(),
        "season": pa.int32(),
        "team_id": pa.string(),
        "trial": pa.int64(),
        "total": pa.int64(),
        "weight": pa.float64(),
    }
)


def leaders(
    points: tuple[int, int], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the teams with the highest ``total`` per trial within each slice of a league season.

    ``points`` holds the points for a win and a draw. A single-slice season (``slice`` is null) is
    aggregated here to one row per team, with ``trial`` set to :data:`ALL_TRIALS` and ``weight``
    set to the number of trials won, splitting ties equally.
    """
    rows = (row for batch in batches for row in batch.to_pylist())
    for (league, season, slice_id), slice_rows in groupby(
        rows, itemgetter("league", "season", "slice")
    ):
        max_totals, contenders, cache = np.zeros(NUM_TRIALS, np.int64), [], {}
        for team, pairings in groupby(slice_rows, itemgetter("team_id")):
            totals = _simulate_final_points(pairings, cache, *points)
            leading = np.flatnonzero(totals >= max_totals)
            max_totals[leading] = totals[leading]
            contenders.append((team, leading, totals[leading]))
        teams = pa.array([team for team, _, _ in contenders])
        trials_won = [
            leading[totals == max_totals[leading]] for _, leading, totals in contenders
        ]
        trials = np.concatenate(trials_won)
        if slice_id is None:
            shares = 1 / np.bincount(trials)
            weights = [shares[team_trials].sum() for team_trials in trials_won]
            columns = (
                teams,
                [ALL_TRIALS] * len(trials_won),
                [0] * len(trials_won),
                weights,
            )
        else:
            teams = teams.take(
                np.repeat(np.arange(len(trials_won)), list(map(len, trials_won)))
            )
            columns = teams, trials, max_totals[trials], np.ones(len(trials))
        yield pa.record_batch(
            [[league] * len(teams), [season] * len(teams), *columns], OUTPUT_SCHEMA
        )


def _simulate_final_points(
    pairings: Iterable[dict], cache: dict, win_points: int, draw_points: int
) -> np.ndarray:
    """Simulate a team's final points in every trial.

    Both teams of a pairing use the same seed, so their results are consistent across tasks. The
    first team stores its opponent's points in ``cache`` to avoid simulating the pairing twice.
    The row without matches holds the team's current points.
    """
    totals = np.zeros(NUM_TRIALS, np.int64)
    for pairing in pairings:
        if not pairing["matches"]:
            totals += pairing["points"]
            continue
        params = (
            pairing["seed"],
            pairing["matches"],
            pairing["p_home"],
            pairing["p_draw"],
        )
        team_points = cache.pop((params, pairing["at_home"]), None)
        if team_points is None:
            home, away = _simulate_pairing_points(*params, win_points, draw_points)
            team_points, opponent_points = (
                (home, away) if pairing["at_home"] else (away, home)
            )
            if len(cache) * opponent_points.itemsize < _MAX_CACHED_PAIRINGS:
                cache[params, not pairing["at_home"]] = opponent_points
        totals += team_points
    return totals


def _simulate_pairing_points(
    seed: int,
    count: int,
    p_home: float,
    p_draw: float,
    win_points: int,
    draw_points: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Simulate the home and away teams' points from ``count`` meetings in every trial."""
    rng = np.random.default_rng(seed)
    if count == 1:
        uniforms = rng.random(NUM_TRIALS)
        wins = uniforms < p_home
        draws = (uniforms < p_home + p_draw) ^ wins
    elif count <= _MAX_TABULATED_MEETINGS:
        wins = _sample_binomial(rng.random(NUM_TRIALS), count, count, p_home)
        open_trials = np.flatnonzero(wins < count)
        remaining = (count - wins.take(open_trials)).astype(np.intp)
        draws = np.zeros(NUM_TRIALS, np.int8)
        draws[open_trials] = _sample_binomial(
            rng.random(len(open_trials)), remaining, count, p_draw / (1 - p_home)
        )
    else:
        wins = rng.binomial(count, p_home, NUM_TRIALS)
        draws = rng.binomial(count - wins, p_draw / (1 - p_home))
    dtype = np.int8 if count * max(win_points, draw_points) < 128 else np.int64
    wins = wins.astype(dtype)
    draws = draws.astype(dtype)
    points_from_draws = draw_points * draws
    return (
        win_points * wins + points_from_draws,
        win_points * (count - wins - draws) + points_from_draws,
    )


def _sample_binomial(
    uniforms: np.ndarray, n: np.ndarray | int, max_n: int, p: float
) -> np.ndarray:
    """Convert ``uniforms`` to binomial samples, using one CDF table for ``n`` up to ``max_n``."""
    p_min = min(p, 1 - p)
    counts = _COUNTS[: max_n + 1]
    odds = (p_min / (1 - p_min)) ** counts[:-1, None]
    cdf = (
        _BINOMIAL_COEFFICIENTS.T[:max_n, : max_n + 1] * odds * (1 - p_min) ** counts
    ).cumsum(axis=0)
    cdf[counts[:-1, None] >= counts] = 1
    samples = np.zeros(len(uniforms), np.int8)
    for thresholds in cdf:
        exceeds_threshold = uniforms > thresholds.take(n)
        if not exceeds_threshold.any():
            break
        samples += exceeds_threshold.view(np.int8)
    return samples if p <= 0.5 else n - samples
