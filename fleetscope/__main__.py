"""Entry point for ``python -m fleetscope`` and for ``spark-submit``."""

import sys

from fleetscope.cli import main

if __name__ == "__main__":
    sys.exit(main())
