"""Entry point for ``python -m timepoint`` and ``spark-submit``."""

import sys

from timepoint.cli import main

if __name__ == "__main__":
    sys.exit(main())
