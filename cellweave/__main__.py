"""CLI entry point for ``python -m cellweave`` and spark-submit."""

from cellweave.cli import main

if __name__ == "__main__":
    main()
