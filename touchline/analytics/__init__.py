"""Standings, records and statistics for leagues, teams and attendance."""
