"""CLI entry point. Run ``python -m hearthroll`` or pass this file to ``spark-submit``."""

from hearthroll.cli import main

if __name__ == "__main__":
    main()
