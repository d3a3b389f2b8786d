"""Run a built-in corpus job and write its output: `python -m linewright.llm --help`."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from linewright.llm.queries import JOBS
from linewright.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(
        prog="linewright.llm",
        epilog="\n".join(
            f"{name:<26}{job.__doc__.splitlines()[0]}" for name, job in jobs.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=jobs, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("--data", required=True, help="corpus folder")
    parser.add_argument(
        "--output", required=True, help="new folder for the Parquet result"
    )
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    jobs[args.job](spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
