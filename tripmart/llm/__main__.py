"""``python -m tripmart.llm QUERY CORPUS OUTPUT`` runs a predefined query and writes the result."""

import argparse

from tripmart.llm.queries import QUERIES
from tripmart.session import create_session

parser = argparse.ArgumentParser(
    "tripmart.llm", description="Run a query on a text corpus."
)
parser.add_argument("query", choices=QUERIES)
parser.add_argument("corpus", help="the folder that holds the tables")
parser.add_argument("output", help="a new folder for the result, as Parquet")
arguments = parser.parse_args()
with create_session(f"tripmart {arguments.query}") as spark:
    QUERIES[arguments.query](spark, arguments.corpus).write.parquet(arguments.output)
