"""Entry point for ``python -m crawlframe`` and for ``spark-submit``."""

import sys

from crawlframe.cli import main

if __name__ == "__main__":
    sys.exit(main())
