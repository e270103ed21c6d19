"""Brute-force DuckDB SQL reference implementations of the exact corpus queries, used in tests."""

from pathlib import Path

from oncoloom.plans.sql import SqlStatements

STATEMENTS = SqlStatements(Path(__file__).parent)
