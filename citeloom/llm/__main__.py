"""CLI entry point for corpus queries: ``python -m citeloom.llm NAME --data-dir FOLDER``."""

from citeloom.cli import main
from citeloom.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
