"""Entry point for ``python -m listenlab`` and for ``spark-submit``."""

from listenlab.cli import main

if __name__ == "__main__":
    main()
