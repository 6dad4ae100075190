"""Reusable DataFrame operators: bounded broadcasts, series changes, ranking, quantiles, upserts."""
