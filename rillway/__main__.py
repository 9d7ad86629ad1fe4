"""CLI entry point. Run ``python -m rillway``, or pass this file to ``spark-submit``."""

from rillway.cli import main

if __name__ == "__main__":
    main()
