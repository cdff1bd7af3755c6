"""Shared test utilities: fixtures, small tables, brute-force reference implementations and result comparison."""
