"""CLI entry point for ``python -m deskwatch`` and ``spark-submit``."""

from deskwatch.cli import main

main()
