"""Run one corpus job: `python -m tillroll.llm JOB --data FOLDER --output FOLDER`."""

import argparse
import inspect
from collections.abc import Sequence

from tillroll.llm import jobs
from tillroll.runtime.execution import releasing_stages, write_and_read
from tillroll.runtime.session import get_session

JOBS = (
    jobs.document_languages,
    jobs.exact_duplicate_groups,
    jobs.near_duplicate_groups,
    jobs.repeated_lines,
    jobs.repeated_substrings,
    jobs.benchmark_leaks,
    jobs.token_round_trip,
    jobs.training_shards,
)


@releasing_stages()
def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        prog="tillroll.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__.replace("%", "%%")
        )
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the input tables"
        )
        subparser.add_argument(
            "--output", required=True, help="the folder for `result` and shards"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(arguments)

    writes_files = "output_dir" in inspect.signature(options.job).parameters
    job_kwargs = {"output_dir": options.output} if writes_files else {}
    result_df = options.job(get_session(), options.data, **job_kwargs)
    write_and_read(result_df, f"{options.output}/result").show(truncate=60)


if __name__ == "__main__":
    main()
