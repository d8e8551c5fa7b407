"""CLI entry point for ``python -m stockledger`` and ``spark-submit``."""

import sys

from stockledger.cli import main

if __name__ == "__main__":
    sys.exit(main())
