"""Entry point for ``python -m growthledger`` and ``spark-submit growthledger/__main__.py``."""

from growthledger.cli import main

if __name__ == "__main__":
    main()
