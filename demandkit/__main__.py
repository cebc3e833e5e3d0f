"""CLI entry point for `python -m demandkit` and spark-submit."""

from demandkit.cli import main

if __name__ == "__main__":
    main()
