"""CLI entry point for ``python -m storefront`` and ``spark-submit``."""

import sys

from storefront.cli import main

sys.exit(main())
