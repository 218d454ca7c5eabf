"""Command-line interface for the corpus queries: ``python -m touchline.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from touchline.llm import queries
from touchline.session import build_session
from touchline.sources.folders import validate_folders

QUERIES = {
    name: function
    for name, function in vars(queries).items()
    if inspect.isfunction(function)
    and function.__module__ == queries.__name__
    and name[0] != "_"
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a query on a corpus directory and write the result as a new Parquet table."""
    parser = argparse.ArgumentParser(prog="touchline.llm", description=main.__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("data_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = build_session()
    validate_folders(spark, inputs=[args.data_dir], outputs=[args.output_dir])
    QUERIES[args.query](spark, args.data_dir).write.parquet(args.output_dir)


if __name__ == "__main__":
    main()
