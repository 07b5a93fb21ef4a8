"""Entry point for ``python -m landsieve`` and ``spark-submit``."""

from landsieve.cli import main

if __name__ == "__main__":
    main()
