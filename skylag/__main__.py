"""Entry point for ``python -m skylag`` and ``spark-submit``."""

from skylag.cli import main

main()
