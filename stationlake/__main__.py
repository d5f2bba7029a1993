"""Run with ``python -m stationlake``, or pass this file to ``spark-submit``."""

import sys

from stationlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
