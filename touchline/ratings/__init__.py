"""Team ratings and other analytics computed on the match graph."""
