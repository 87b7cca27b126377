"""Entry point for ``python -m prepkit`` and ``spark-submit``."""

from prepkit.cli import main

if __name__ == "__main__":
    main()
