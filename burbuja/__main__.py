"""CLI entry point for ``python -m burbuja`` and ``spark-submit``."""

from burbuja.cli import main

if __name__ == "__main__":
    main()
