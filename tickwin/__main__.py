"""Entry point for ``python -m tickwin`` and for ``spark-submit``."""

from tickwin.cli import main

if __name__ == "__main__":
    main()
