"""CLI entry point for ``python -m cartwise`` and ``spark-submit``."""

from cartwise.cli import main

if __name__ == "__main__":
    main()
