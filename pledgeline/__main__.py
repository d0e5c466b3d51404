"""Entry point for `python -m pledgeline` and spark-submit."""

from pledgeline.cli import main

main()
