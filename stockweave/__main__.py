"""Entry point for ``python -m stockweave`` and ``spark-submit``."""

import sys

from stockweave.cli import main

if __name__ == "__main__":
    sys.exit(main())
