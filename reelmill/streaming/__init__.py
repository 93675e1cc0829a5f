"""Structured Streaming jobs.

Each job reads its input tables as file streams, processes all available data, and returns the
results stored so far. Rerunning with the same `output` resumes where the previous run finished or was
interrupted. Late-arriving rows are always processed.
"""
