"""Audits that detect data quality issues and measure their impact on the league report."""
