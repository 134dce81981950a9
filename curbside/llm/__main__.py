"""Run one of the corpus queries on a data folder: ``python -m curbside.llm NAME --data FOLDER``."""

from argparse import ArgumentParser
from collections.abc import Sequence

from curbside.catalog import get_module_queries
from curbside.llm import queries
from curbside.session import session_builder


def main(argv: Sequence[str] | None = None) -> None:
    """Run the named query and write the result as Parquet, or show its first rows."""
    queries_by_name = get_module_queries(queries)
    parser = ArgumentParser(
        prog="curbside.llm",
        description="Prepare a text corpus for language-model training.",
    )
    parser.add_argument("name", choices=queries_by_name)
    parser.add_argument("--data", required=True, help="folder that holds the tables")
    parser.add_argument(
        "--output",
        help="new folder for the result as Parquet (default: show its first rows)",
    )
    options = parser.parse_args(argv)

    result = queries_by_name[options.name](
        session_builder(f"curbside {options.name}").getOrCreate(), options.data
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=40)


if __name__ == "__main__":
    main()
