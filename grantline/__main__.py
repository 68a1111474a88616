"""CLI entry point for ``python -m grantline`` and ``spark-submit``."""

from grantline.cli import main

if __name__ == "__main__":
    main()
