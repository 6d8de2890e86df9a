"""Entry point for ``python -m purlin`` and for spark-submit."""

import sys

from purlin.cli import main

if __name__ == "__main__":
    sys.exit(main())
