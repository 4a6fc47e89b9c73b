"""Run one corpus job over the tables of a data folder, and write its result as Parquet."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from quartermill.llm import jobs
from quartermill.session import build_session

JOBS = (
    jobs.document_languages,
    jobs.deduplicated_sentences,
    jobs.document_fingerprints,
    jobs.stored_token_ids,
    jobs.language_model_scores,
    jobs.packing_plan,
    jobs.packed_sequences,
    jobs.simhash_groups,
    jobs.secret_findings,
    jobs.deduplicated_strings,
    jobs.benchmark_contamination,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job. Each job is a subcommand, with its folder parameters as options."""
    parser = argparse.ArgumentParser(
        prog="python -m quartermill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(metavar="job", required=True)
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=job.__doc__)
        subparser.set_defaults(job=job)
        subparser.add_argument("data_dir", help="folder of documents.parquet")
        subparser.add_argument("output", help="new Parquet folder for the result")
        for name in list(inspect.signature(job).parameters)[2:]:
            subparser.add_argument(f"--{name.replace('_', '-')}")
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    job(build_session(), **options).write.parquet(output_path)


if __name__ == "__main__":
    main()
