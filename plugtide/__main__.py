"""Entry point for ``python -m plugtide`` and ``spark-submit``."""

import sys

from plugtide.cli import main

sys.exit(main())
