"""Entry point for `python -m quartermill` and spark-submit."""

from quartermill.cli import main

raise SystemExit(main())
