"""Entry point for ``python -m stagelake``. This file can also be passed to ``spark-submit``."""

from stagelake.cli import main

if __name__ == "__main__":
    main()
