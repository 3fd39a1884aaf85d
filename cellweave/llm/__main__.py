"""CLI entry point for corpus jobs: ``python -m cellweave.llm JOB --input DIR --output DIR``."""

from cellweave import cli
from cellweave.llm import jobs

if __name__ == "__main__":
    cli.main(modules=[jobs])
