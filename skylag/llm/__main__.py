"""Entry point for ``python -m skylag.llm`` and ``spark-submit``."""

from skylag.llm.cli import main

main()
