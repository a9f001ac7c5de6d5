"""CLI entry point for ``python -m skysift`` and ``spark-submit``."""

from skysift.cli import main

main()
