"""CLI entry point for ``python -m watchtally`` and ``spark-submit watchtally/__main__.py``."""

import sys

from watchtally.cli import main

sys.exit(main())
