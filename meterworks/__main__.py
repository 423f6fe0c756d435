"""CLI entry point for ``python -m meterworks`` and ``spark-submit``."""

from meterworks.cli import main

if __name__ == "__main__":
    main()
