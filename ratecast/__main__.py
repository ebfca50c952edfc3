"""Entry point for ``python -m ratecast`` and ``spark-submit``."""

from ratecast.cli import main

if __name__ == "__main__":
    main()
