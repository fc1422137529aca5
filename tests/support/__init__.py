"""Test helpers: table builders, row comparisons and brute-force reference implementations of the jobs."""
