"""Command-line entry point for ``python -m balancete`` and ``spark-submit``."""

from balancete.cli import main

if __name__ == "__main__":
    main()
