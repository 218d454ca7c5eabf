"""File-based pipelines for the league report and table loads."""
