"""CLI entry point: run ``python -m stallbook`` or pass this file to ``spark-submit``."""

from stallbook.cli import main

if __name__ == "__main__":
    main()
