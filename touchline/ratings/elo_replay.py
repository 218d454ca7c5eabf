"""Sequential per-match Elo updates, run on executors over pre-sorted rows."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa

INITIAL_RATING = 1500.0
RATING_SCALE = 400.0
K_FACTOR = 20.0

OUTPUT_SCHEMA = pa.schema(
    {
        "league": pa.string(),
        "part": pa.int32(),
        "team_id": pa.string(),
        "season": pa.int32(),
        "opening": pa.float64(),
        "rating": pa.float64(),
        "sensitivity": pa.float64(),
    }
)

_SLOPE = K_FACTOR * math.log(10) / RATING_SCALE
_OUTPUT_BATCH_SIZE = 10_000


def replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute Elo ratings from ``league, part, season, home, away, result`` rows in match order.

    A row with a null away team seeds the home team's opening rating from ``result``. Rows are
    streamed; only the ratings for the current slice (``part``) are held in memory.
    """
    rows = (row for batch in batches for row in zip(*map(_as_list, batch.columns)))
    ratings = (
        (*slice_key, *season_end)
        for slice_key, matches in groupby(rows, key=itemgetter(0, 1))
        for season_end in _replay_part(matches)
    )
    while chunk := list(islice(ratings, _OUTPUT_BATCH_SIZE)):
        yield pa.record_batch(list(zip(*chunk)), schema=OUTPUT_SCHEMA)


def _as_list(column: pa.Array) -> list:
    """Convert an Arrow array to a list via NumPy, which is much faster than ``to_pylist``."""
    return column.to_numpy(zero_copy_only=False).tolist()


@dataclass(slots=True)
class _TeamState:
    """Team Elo state; ``sensitivity`` is the fraction of ``opening`` error left in ``rating``."""

    opening: float = INITIAL_RATING
    rating: float = INITIAL_RATING
    sensitivity: float = 1.0
    last_season: int | None = None


def _replay_part(matches: Iterable[tuple]) -> Iterator[tuple]:
    """Yield the state of each team at the end of every season that it plays in."""
    team_states = defaultdict(_TeamState)
    for season, season_matches in groupby(matches, key=itemgetter(2)):
        for _, _, _, home_id, away_id, result in season_matches:
            if away_id is None:
                team_states[home_id] = _TeamState(opening=result, rating=result)
                continue
            home = team_states[home_id]
            away = team_states[away_id]
            expected = 1.0 / (
                1.0 + 10.0 ** ((away.rating - home.rating) / RATING_SCALE)
            )
            rating_delta = K_FACTOR * (result - expected)
            home.rating += rating_delta
            away.rating -= rating_delta
            decay_factor = 1.0 - _SLOPE * expected * (1.0 - expected)
            home.sensitivity *= decay_factor
            away.sensitivity *= decay_factor
            home.last_season = away.last_season = season
        for team_id, state in team_states.items():
            if state.last_season == season:
                yield team_id, season, state.opening, state.rating, state.sensitivity
