"""Shared test utilities: synthetic tables, row comparison and brute-force reference implementations of the jobs."""
