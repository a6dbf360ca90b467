"""Entry point for `python -m furrow` and for spark-submit."""

from furrow.cli import main

if __name__ == "__main__":
    main()
