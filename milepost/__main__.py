"""CLI entry point for ``python -m milepost`` and ``spark-submit``."""

import sys

from milepost.cli import main

if __name__ == "__main__":
    sys.exit(main())
