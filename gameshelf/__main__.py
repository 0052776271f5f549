"""Entry point for ``python -m gameshelf`` and ``spark-submit``."""

from gameshelf.cli import main

main()
