"""CLI entry point for ``python -m cadastre`` and ``spark-submit``."""

import sys

from cadastre.cli import main

if __name__ == "__main__":
    sys.exit(main())
