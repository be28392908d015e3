"""Entry point for ``python -m panelcast``; can also be passed to ``spark-submit``."""

import sys

from panelcast.cli import main

if __name__ == "__main__":
    sys.exit(main())
