"""Statistical models of scores, attendance and playing styles."""
