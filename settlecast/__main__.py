"""CLI entry point for ``python -m settlecast`` and ``spark-submit``."""

import sys

from settlecast.cli import main

if __name__ == "__main__":
    sys.exit(main())
