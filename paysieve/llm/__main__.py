"""Entry point for ``python -m paysieve.llm``, which exposes the corpus queries as subcommands."""

from paysieve.cli import main
from paysieve.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
