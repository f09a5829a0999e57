"""CLI entry point for ``python -m wickwork`` and ``spark-submit``."""

from wickwork.cli import main

if __name__ == "__main__":
    main()
