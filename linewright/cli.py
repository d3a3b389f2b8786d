"""Command-line interface. See `python -m linewright --help`."""

import argparse
import inspect
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from linewright.distributed.sampling import DEFAULT_SEED
from linewright.operators.constraints import ConstraintError
from linewright.plans import dirty_dataset
from linewright.plans.acceptance import run_acceptance_checks
from linewright.plans.loading import InvalidInputError
from linewright.plans.reporting_run import run_reports, run_strictly
from linewright.plans.settings import MissingSettingError
from linewright.queries.catalog import all_queries, stores_outputs
from linewright.session import build_session
from linewright.sources.warehouse import MissingOutput, Warehouse

FAILED = 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit code is 1 if data validation fails and 2 on a usage error."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        return args.command(args) or 0
    except (InvalidInputError, ConstraintError) as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return FAILED
    except (FileNotFoundError, MissingOutput, MissingSettingError) as error:
        parser.error(str(error))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        parser.error(error.getMessage())


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="linewright", description="Order-line data jobs."
    )
    parser.add_argument(
        "--master", help="Spark master, such as local[8]; not with spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, **path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        for option, help_text in path_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        return subparser

    run = add_command(
        "run", _cmd_run, input="landing folder of CSV files", output="warehouse folder"
    )
    mode = run.add_mutually_exclusive_group()
    mode.add_argument(
        "--run-id", help="a restart with the same id skips finished stages"
    )
    mode.add_argument(
        "--strict",
        action="store_true",
        help="fail on any refused file; keep the last good exports",
    )

    dirty = add_command(
        "dirty",
        _cmd_dirty,
        input="typed lines: a Parquet table, or a .csv file with ISO dates",
        output="warehouse folder for the CSV files",
        manifest="JSON file to write",
    )
    dirty.add_argument("--seed", type=int, default=DEFAULT_SEED)

    add_command("check", _cmd_check, output="warehouse folder of a finished run")

    query = add_command("query", _cmd_query, data="folder of input tables")
    query.add_argument(
        "name", choices=all_queries(), metavar="NAME", help="see `queries`"
    )
    query.add_argument(
        "--output", help="warehouse folder for what the query stores or returns"
    )
    query.add_argument("--rows", type=int, default=20, help="rows to print")

    add_command("queries", _cmd_queries)

    show = add_command("show", _cmd_show, output="warehouse folder")
    show.add_argument("table", nargs="?")
    show.add_argument("--rows", type=int, default=20, help="rows to print")

    sql = add_command("sql", _cmd_sql, output="warehouse folder")
    sql.add_argument("statement")
    sql.add_argument("--rows", type=int, default=20, help="rows to print")

    add_command("superseded", _cmd_superseded, output="warehouse folder")
    return parser


def _cmd_run(args: argparse.Namespace) -> int | None:
    """Load CSV files, count defects, clean, validate, report and export."""
    job = run_strictly if args.strict else partial(run_reports, run_id=args.run_id)
    summary = job(_get_spark_session(args), args.input, args.output).first()
    for name, value in summary.asDict().items():
        print(f"{name:<18} {'-' if value is None else value}")
    return None if summary.status == "complete" else FAILED


def _cmd_dirty(args: argparse.Namespace) -> None:
    """Write typed lines as CSV files with known defects, and print the files' folder."""
    spark = _get_spark_session(args)
    dirty_dataset.make_dirty_dataset(
        spark, args.input, args.output, args.manifest, args.seed
    )
    print(*Warehouse(spark, args.output).snapshot().paths(dirty_dataset.DIRTY_CSV))


def _cmd_check(args: argparse.Namespace) -> int | None:
    """Check that a finished run's tables are complete and agree with each other."""
    checks = (
        run_acceptance_checks(_get_spark_session(args), args.output)
        .orderBy("check_name")
        .collect()
    )
    for name, actual, expected, passed in checks:
        print(f"{'ok' if passed else 'FAILED':<7}{name:<24}{actual} against {expected}")
    return None if all(check.passed for check in checks) else FAILED


def _cmd_query(args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    spark = _get_spark_session(args)
    query = all_queries()[args.name]
    if stores_outputs(query):
        result = query(spark, args.data, output_dir=args.output)
    elif args.output:
        result = Warehouse(spark, args.output).write(args.name, query(spark, args.data))
    else:
        result = query(spark, args.data)
    _print_table(result, args.rows)


def _cmd_queries(args: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in all_queries().items():
        print(f"{name:<32}{inspect.getdoc(query).splitlines()[0]}")


def _cmd_show(args: argparse.Namespace) -> None:
    """Print a published table or, without a name, the folders of all current outputs."""
    snapshot = Warehouse(_get_spark_session(args), args.output).snapshot()
    if args.table:
        _print_table(snapshot.read(args.table), args.rows)
        return
    for name in sorted(snapshot.outputs):
        print(f"{name:<32}{' '.join(snapshot.paths(name))}")


def _cmd_sql(args: argparse.Namespace) -> None:
    """Run a Spark SQL statement on the published tables."""
    spark = _get_spark_session(args)
    Warehouse(spark, args.output).snapshot().register_views()
    _print_table(spark.sql(args.statement), args.rows)


def _cmd_superseded(args: argparse.Namespace) -> None:
    """List the folders that no current output uses, for a retention job to remove."""
    for path in Warehouse(_get_spark_session(args), args.output).superseded():
        print(path)


def _get_spark_session(args: argparse.Namespace) -> SparkSession:
    spark_conf = {
        key: value for key, _, value in (entry.partition("=") for entry in args.conf)
    }
    return SparkSession.getActiveSession() or build_session(args.master, spark_conf)


def _print_table(df: DataFrame, num_rows: int) -> None:
    df.show(num_rows, truncate=60)
