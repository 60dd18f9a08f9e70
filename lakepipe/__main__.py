"""Entry point for ``python -m lakepipe`` and spark-submit."""

import sys

from lakepipe.cli import main

if __name__ == "__main__":
    sys.exit(main())
