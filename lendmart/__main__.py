"""CLI entry point. Run ``python -m lendmart`` or pass this file to ``spark-submit``."""

from lendmart.cli import main

if __name__ == "__main__":
    main()
