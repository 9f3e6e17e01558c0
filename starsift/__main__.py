"""Entry point for ``python -m starsift`` and ``spark-submit``."""

from starsift.cli import main

main()
