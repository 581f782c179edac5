"""CLI entry point for the corpus jobs: ``python -m tractwise.llm JOB --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from tractwise.llm import embedding_queries, queries
from tractwise.session import build_session
from tractwise.sources.outputs import JobFolder

JOBS = {
    job.__name__: job
    for job in (
        queries.repetition_verdicts,
        queries.quality_scores,
        queries.toxicity_scores,
        queries.license_labels,
        queries.document_fingerprints,
        queries.near_duplicate_groups,
        queries.repeated_passages,
        queries.source_mix,
        queries.balanced_shards,
        queries.packed_pieces,
        embedding_queries.whitened_embeddings,
        embedding_queries.best_matches,
        embedding_queries.embedding_clusters,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tractwise.llm", description="Run a corpus job and print where it wrote."
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument(
        "--input",
        required=True,
        help="folder with the tables documents, labels or embeddings",
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder in which each job gets a folder of its own",
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    args = parser.parse_args(argv)

    spark = build_session(args.local)
    job_output = JobFolder(spark, args.job, args.output)
    job_output.publish(JOBS[args.job](spark, args.input))
    print(*job_output.table.data_folders())


if __name__ == "__main__":
    main()
