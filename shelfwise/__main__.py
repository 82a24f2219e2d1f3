"""Entry point for ``python -m shelfwise`` and ``spark-submit shelfwise/__main__.py``."""

import sys

from shelfwise.cli import main

sys.exit(main())
