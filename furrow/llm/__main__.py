"""Entry point for `python -m furrow.llm` and for spark-submit."""

from furrow.llm.cli import main

if __name__ == "__main__":
    main()
