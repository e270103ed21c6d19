"""CLI entry point for ``python -m oncoloom`` and ``spark-submit``."""

import sys

from oncoloom.cli import main

if __name__ == "__main__":
    sys.exit(main())
