"""Command-line entry point for the corpus jobs."""

from reelmill.cli import main
from reelmill.jobs import collect_jobs
from reelmill.llm import queries

if __name__ == "__main__":
    raise SystemExit(main(jobs=collect_jobs(queries)))
