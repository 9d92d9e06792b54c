"""CLI entry point: `python -m dwellmark.llm JOB --data-dir DIR [options]`."""

from dwellmark.cli import main
from dwellmark.llm import queries

if __name__ == "__main__":
    main(available={name: getattr(queries, name) for name in queries.__all__})
