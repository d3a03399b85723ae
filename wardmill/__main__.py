"""CLI entry point for ``python -m wardmill`` and ``spark-submit``."""

import sys

from wardmill.cli import main

if __name__ == "__main__":
    sys.exit(main())
