"""Entry point for ``python -m blotterlake`` and ``spark-submit``."""

from blotterlake.cli import main

if __name__ == "__main__":
    main()
