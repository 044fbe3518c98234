"""Entry point for ``python -m sluiceway`` and ``spark-submit``."""

from sluiceway.cli import main

raise SystemExit(main())
