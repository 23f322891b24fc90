"""CLI entry point: ``python -m tillwise.llm COMMAND``, with one command per corpus query."""

import sys

from pyspark.sql import DataFrame

from tillwise.cli import main
from tillwise.llm import queries

if __name__ == "__main__":
    sys.exit(main(commands={DataFrame: [queries]}))
