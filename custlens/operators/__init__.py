"""Reusable DataFrame operators: profiles, summaries, grids, sampling, joins."""
