"""Entry point for ``python -m lanewatch``."""

from lanewatch.cli import main

main()
