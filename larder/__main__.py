"""CLI entry point for ``python -m larder`` and ``spark-submit``."""

from larder.cli import main

main()
