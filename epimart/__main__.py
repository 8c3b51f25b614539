"""CLI entry point for `python -m epimart` and spark-submit."""

from epimart.cli import main

if __name__ == "__main__":
    main()
