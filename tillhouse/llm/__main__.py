"""Entry point for `python -m tillhouse.llm` and for spark-submit."""

from tillhouse.llm.cli import main

main()
