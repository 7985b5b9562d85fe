"""Run one of the corpus jobs on a data folder."""

import argparse
from collections.abc import Sequence

from castline.llm import queries
from castline.session import build_session
from castline.sources.tables import replace_table

JOBS = {
    job.__name__: job
    for job in (
        queries.page_texts,
        queries.quality_scores,
        queries.document_languages,
        queries.near_duplicate_classes,
        queries.formatted_conversations,
        queries.token_counts,
        queries.bpe_round_trip,
        queries.packed_documents,
        queries.training_sequences,
        queries.nearest_embeddings,
        queries.top_inner_products,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="python -m castline.llm",
        description=__doc__,
        epilog="\n".join(f"{name}\n    {job.__doc__}" for name, job in JOBS.items()),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="job", help="one of those listed below"
    )
    parser.add_argument(
        "--data", required=True, help="the folder that holds the tables"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the table to write, in place of an earlier result",
    )
    args = parser.parse_args(argv)
    with build_session(f"castline-{args.job}", {}) as spark:
        replace_table(JOBS[args.job](spark, args.data), args.output)


if __name__ == "__main__":
    main()
