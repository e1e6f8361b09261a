"""CLI entry point: run ``python -m tremorwatch`` or pass this file to ``spark-submit``."""

from tremorwatch.cli import main

if __name__ == "__main__":
    main()
