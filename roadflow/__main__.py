"""CLI launcher for ``python -m roadflow`` and ``spark-submit``."""

from roadflow.cli.main import main

if __name__ == "__main__":
    main()
