"""Entry point for ``python -m clientela`` and ``spark-submit``."""

import sys

from clientela.cli import main

if __name__ == "__main__":
    sys.exit(main())
