"""Entry point for ``python -m stationlake`` and ``spark-submit``."""

import sys

from stationlake.cli import main

if __name__ == "__main__":
    sys.exit(main())
