"""Entry point for `python -m reelmill` and `spark-submit`."""

import sys

from reelmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
