"""Run one corpus operator on a directory of tables and write its result to OUTPUT/result."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from tillbook.llm import queries
from tillbook.session import build_session

QUERIES = {
    query.__name__: query
    for query in (
        queries.page_texts,
        queries.document_languages,
        queries.documents_without_boilerplate,
        queries.similar_documents,
        queries.similar_embeddings,
        queries.benchmark_contamination,
        queries.document_quality,
        queries.document_likelihoods,
        queries.stored_token_ids,
        queries.packed_sequences,
    )
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the operator named on the command line. An existing result is never overwritten."""
    parser = argparse.ArgumentParser(prog="tillbook.llm", description=__doc__)
    parser.add_argument(
        "name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES)
    )
    parser.add_argument("input", metavar="INPUT", help="folder of the corpus tables")
    parser.add_argument("output", metavar="OUTPUT", help="folder to write in")
    parser.add_argument("--master", help="Spark master, unless spark-submit names it")
    args = parser.parse_args(argv)

    query, options = QUERIES[args.name], {}
    if "output_dir" in inspect.signature(query).parameters:
        options["output_dir"] = f"{args.output}/tokens"
    result = query(spark or build_session(master=args.master), args.input, **options)
    result.write.parquet(f"{args.output}/result")


if __name__ == "__main__":
    main()
