"""CLI entry point for ``python -m featurefuse`` and ``spark-submit``."""

import sys

from featurefuse.cli import main

if __name__ == "__main__":
    sys.exit(main())
