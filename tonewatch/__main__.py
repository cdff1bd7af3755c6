"""CLI entry point for ``python -m tonewatch`` and ``spark-submit``."""

from tonewatch.cli import main

if __name__ == "__main__":
    main()
