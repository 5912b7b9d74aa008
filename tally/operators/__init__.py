"""Relational building blocks composed by the plans: current-report selection,
ranking, nested reshaping, seat allocation and integrity checks."""
