"""CLI entry point for ``python -m patronscope`` and ``spark-submit``."""

import sys

from patronscope.cli import main

sys.exit(main())
