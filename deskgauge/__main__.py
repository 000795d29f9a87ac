"""Entry point for ``python -m deskgauge`` and ``spark-submit``."""

from deskgauge.cli import main

if __name__ == "__main__":
    main()
