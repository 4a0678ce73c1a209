"""CLI entry point for `python -m docloom` and spark-submit."""

from docloom.cli import main

if __name__ == "__main__":
    main()
