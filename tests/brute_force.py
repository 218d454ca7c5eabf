"""Single-machine reference implementations used to verify the distributed iterative jobs."""

from collections import Counter, defaultdict, deque
from itertools import combinations
from typing import NamedTuple

import numpy as np

from tests.comparing import fetch_sql_rows
from touchline.operators.duckdb_sql import PLAYED_MATCHES


class Match(NamedTuple):
    season: int
    home: str
    away: str
    result: float

    def sides(self) -> list[tuple[str, str, float]]:
        return [
            (self.home, self.away, self.result),
            (self.away, self.home, 1 - self.result),
        ]


def load_played_matches(data_dir: str) -> list[Match]:
    """Load a warehouse's played matches in chronological order."""
    sql = f"""
        SELECT season, home_team_id, away_team_id, (sign(home_score::BIGINT - away_score) + 1) / 2
        FROM {PLAYED_MATCHES} ORDER BY match_date, match_id
    """
    return [Match(*row) for row in fetch_sql_rows(data_dir, sql)]


def load_team_leagues(data_dir: str) -> dict[str, str]:
    """Map each team id to its league, skipping teams with a null league."""
    return dict(
        fetch_sql_rows(
            data_dir, "SELECT team_id, league FROM teams WHERE league IS NOT NULL"
        )
    )


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


def find_similar_teams(teams: list[tuple]) -> list[tuple]:
    """Fuzzy-match names within each city by comparing all pairs of ``(team_id, name, city)``."""
    normalized = [
        (team, *((text or "").strip(" ").lower() for text in fields))
        for team, *fields in teams
    ]
    return [
        (a, b, city, distance)
        for (a, name, city), (b, other_name, other_city) in combinations(
            sorted(normalized), 2
        )
        if city and city == other_city and name and other_name
        if abs(len(name) - len(other_name)) <= 2
        and (distance := edit_distance(name, other_name)) <= 2
    ]


def elo_by_match(matches: list[Match], league_by_team: dict[str, str]) -> list[tuple]:
    ratings, season_end_ratings = defaultdict(lambda: 1500.0), {}
    for season, home, away, result in matches:
        if home in league_by_team and league_by_team[home] == league_by_team.get(away):
            delta = 20 * (result - _expected_score(ratings[home], ratings[away]))
            ratings[home] += delta
            ratings[away] -= delta
            season_end_ratings |= {
                (team, season): ratings[team] for team in (home, away)
            }
    return [
        (league_by_team[key[0]], *key, rating)
        for key, rating in season_end_ratings.items()
    ]


def elo_by_season(matches: list[Match]) -> list[tuple]:
    ratings, rows = defaultdict(lambda: 1500.0), []
    for season, appearances in _group_appearances_by_season(matches).items():
        residuals_by_team = defaultdict(list)
        for team, opponent, result in appearances:
            residuals_by_team[team].append(
                result - _expected_score(ratings[team], ratings[opponent])
            )
        for team, residuals in residuals_by_team.items():
            new_rating = ratings[team] + min(20, 400 / len(residuals)) * sum(residuals)
            rows.append((team, season, len(residuals), ratings[team], new_rating))
            ratings[team] = new_rating
    return rows


def colley(matches: list[Match]) -> list[tuple]:
    rows = []
    for season, appearances in _group_appearances_by_season(matches).items():
        index = {
            team: i
            for i, team in enumerate({appearance[0] for appearance in appearances})
        }
        matrix = 2 * np.eye(len(index))
        rhs = np.ones(len(index))
        for team, opponent, result in appearances:
            matrix[index[team], [index[team], index[opponent]]] += [1, -1]
            rhs[index[team]] += result - 0.5
        for team, rating in zip(index, np.linalg.solve(matrix, rhs).tolist()):
            results = [result for team_id, _, result in appearances if team_id == team]
            rows.append(
                (team, season, len(results), results.count(1), results.count(0), rating)
            )
    return rows


def pagerank(matches: list[Match]) -> list[tuple]:
    loss_edges = [
        side[:2] for match in matches for side in match.sides() if side[2] == 0
    ]
    teams = {team for edge in loss_edges for team in edge}
    out_degree = Counter(loser for loser, _ in loss_edges)
    ranks = dict.fromkeys(teams, 1 / len(teams))
    for _ in range(20):
        dangling_share = sum(
            ranks[team] for team in teams if not out_degree[team]
        ) / len(teams)
        contributions = dict.fromkeys(teams, dangling_share)
        for loser, winner in loss_edges:
            contributions[winner] += ranks[loser] / out_degree[loser]
        ranks = {team: 0.15 / len(teams) + 0.85 * contributions[team] for team in teams}
    return list(ranks.items())


def linked_groups(matches: list[Match]) -> list[tuple]:
    rows = []
    for season, appearances in _group_appearances_by_season(matches).items():
        unvisited = {appearance[0] for appearance in appearances}
        while unvisited:
            component = _shortest_path_lengths(
                unvisited.pop(), [appearance[:2] for appearance in appearances]
            )
            rows += [
                (season, team, min(component), len(component)) for team in component
            ]
            unvisited -= set(component)
    return rows


def win_chains(matches: list[Match]) -> list[tuple]:
    rows = []
    for season, appearances in _group_appearances_by_season(matches).items():
        win_edges = [appearance[:2] for appearance in appearances if appearance[2] == 1]
        if win_edges:
            win_counts = Counter(winner for winner, _ in win_edges)
            source = min((-count, team) for team, count in win_counts.items())[1]
            rows += [
                (season, team, source, hops)
                for team, hops in _shortest_path_lengths(source, win_edges).items()
            ]
    return rows


def modularity(matches: list[Match], community_by_team: dict[str, str]) -> float:
    """Compute match graph modularity, treating unassigned teams as singleton communities."""
    edges = [
        [community_by_team.get(team, (team,)) for team in match[1:3]]
        for match in matches
    ]
    internal_fraction = sum(src == dst for src, dst in edges) / len(edges)
    degrees = Counter(community for edge in edges for community in edge)
    return internal_fraction - sum(
        (degree / (2 * len(edges))) ** 2 for degree in degrees.values()
    )


def _expected_score(rating: float, opponent_rating: float) -> float:
    return 1 / (1 + 10 ** ((opponent_rating - rating) / 400))


def _group_appearances_by_season(matches: list[Match]) -> dict[int, list[tuple]]:
    appearances_by_season = defaultdict(list)
    for match in matches:
        appearances_by_season[match.season] += match.sides()
    return appearances_by_season


def _shortest_path_lengths(source: str, edges: list[tuple]) -> dict[str, int]:
    neighbours = defaultdict(set)
    for node, neighbour in edges:
        neighbours[node].add(neighbour)
    distances, queue = {source: 0}, deque([source])
    while queue:
        node = queue.popleft()
        for neighbour in neighbours[node] - distances.keys():
            distances[neighbour] = distances[node] + 1
            queue.append(neighbour)
    return distances
