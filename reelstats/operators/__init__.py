"""Reusable DataFrame steps: aggregation states, dimension versions, joins, ranking."""
