"""CLI entry point for ``python -m signalmill`` and ``spark-submit``."""

import sys

from signalmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
