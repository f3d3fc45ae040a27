"""Entry point for ``python -m postlytics`` and ``spark-submit``."""

import sys

from postlytics.cli import main

if __name__ == "__main__":
    sys.exit(main())
