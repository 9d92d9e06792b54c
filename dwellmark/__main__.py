"""CLI entry point. Run with `python -m dwellmark` or `spark-submit dwellmark/__main__.py`."""

from dwellmark.cli import main

if __name__ == "__main__":
    main()
