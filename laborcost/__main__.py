"""CLI entry point for `python -m laborcost` and spark-submit."""

from laborcost.cli import main

if __name__ == "__main__":
    main()
