"""CLI entry point for ``python -m ductflow`` and ``spark-submit``."""

from ductflow.cli import main

main()
