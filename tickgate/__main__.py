"""Entry point for ``python -m tickgate`` and spark-submit."""

from tickgate.cli import main

if __name__ == "__main__":
    main()
