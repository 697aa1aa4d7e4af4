"""CLI entry point for `python -m depcensus` and spark-submit."""

from depcensus.cli.main import main

if __name__ == "__main__":
    main()
