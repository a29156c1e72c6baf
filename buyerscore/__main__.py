"""Entry point for ``python -m buyerscore`` and ``spark-submit``."""

from buyerscore.cli import main

if __name__ == "__main__":
    main()
