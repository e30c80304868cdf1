"""Command-line interface: ``python -m shelfward.llm QUERY --input FOLDER --output FOLDER``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shelfward.llm import queries
from shelfward.session import session_builder

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_main_texts,
        queries.url_verdicts,
        queries.toxicity_scores,
        queries.secret_spans,
        queries.texts_without_repeated_lines,
        queries.document_groups,
        queries.vector_groups,
        queries.benchmark_overlaps,
        queries.token_file_contents,
        queries.packed_pieces,
        queries.top_collocations,
        queries.whitened_components,
        queries.token_round_trips,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Apply one corpus operator to a folder of tables and write its result as Parquet."""
    parser = argparse.ArgumentParser(prog="shelfward.llm", description=main.__doc__)
    parser.add_argument("query", choices=QUERIES)
    parser.add_argument("--input", required=True, metavar="FOLDER")
    parser.add_argument(
        "--output", required=True, metavar="FOLDER", help="must not exist yet"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or session_builder().getOrCreate()
    QUERIES[args.query](spark, args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
