"""Entry point for ``python -m gravida`` and for ``spark-submit``."""

from gravida.cli import main

if __name__ == "__main__":
    main()
