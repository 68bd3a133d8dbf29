"""Entry point for ``python -m adshelf`` and ``spark-submit``."""

from adshelf.cli import main

if __name__ == "__main__":
    main()
