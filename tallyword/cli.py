"""The command line: list the jobs, run one, follow a stream, or query tables and views in SQL."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tallyword.catalog import jobs, get_required_arguments, discover_streams
from tallyword.plans.restaurant import DEFAULT_AS_OF
from tallyword.session import start_session
from tallyword.sources.workspace import WorkingData
from tallyword.sql import register_sql_objects

# Value parsers keyed by parameter type annotation. Any other type is parsed as JSON.
_ARGUMENT_PARSERS = {
    str: str,
    str | None: str,
    date: date.fromisoformat,
    timedelta | None: lambda seconds: timedelta(seconds=float(seconds)),
}


class _UsageError(Exception):
    """Raised when the command-line arguments are invalid for the job or stream."""


def main(argv: Sequence[str] | None = None) -> None:
    """Parse `argv` (the process arguments by default) and run the selected command."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        args.command(args)
    except _UsageError as error:
        parser.error(str(error))


def _list(given: argparse.Namespace) -> None:
    for heading, funcs in {
        "Jobs to run:": jobs(),
        "\nStreams to follow:": discover_streams(),
    }.items():
        print(heading)
        for name, func in funcs.items():
            print(f"  {name:30} {inspect.getdoc(func).splitlines()[0]}")


def _run(given: argparse.Namespace) -> None:
    job = jobs()[given.job]
    kwargs = _parse_settings(job, given.settings, supplied=("spark", "data_dir"))
    with WorkingData():
        _output_result(
            job(start_session(given.master), given.data_dir, **kwargs), given
        )


def _follow(given: argparse.Namespace) -> None:
    start_stream = discover_streams()[given.stream]
    kwargs = _parse_settings(start_stream, given.settings, supplied=("spark",))
    start_stream(start_session(given.master), **kwargs).awaitTermination()


def _sql(given: argparse.Namespace) -> None:
    spark = start_session(given.master)
    register_sql_objects(spark, given.data_dir, given.as_of)
    _output_result(spark.sql(given.query, args=dict(given.settings)), given)


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default whatever spark-submit sets"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--save", metavar="FOLDER", help="write the result to a new Parquet folder"
    )
    output_parser.add_argument(
        "--rows", type=int, default=20, help="how many rows to show"
    )
    key_value_options = {
        "nargs": "*",
        "metavar": "name=value",
        "type": lambda text: text.partition("=")[::2],
    }

    parser = argparse.ArgumentParser(prog="tallyword", description=__doc__)
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs and streams").set_defaults(
        command=_list
    )

    run = commands.add_parser(
        "run", parents=[session_parser, output_parser], help="run a job"
    )
    run.add_argument("job", choices=jobs(), metavar="job")
    run.add_argument("data_dir", help="the folder of input tables")
    run.add_argument(
        "settings",
        **key_value_options,
        help="arguments of the job, such as as_of=2025-01-20",
    )
    run.set_defaults(command=_run)

    follow = commands.add_parser(
        "follow", parents=[session_parser], help="keep tables current from an inbox"
    )
    follow.add_argument("stream", choices=discover_streams())
    follow.add_argument(
        "settings",
        **key_value_options,
        help="arguments of the stream; intervals are in seconds",
    )
    follow.set_defaults(command=_follow)

    sql = commands.add_parser(
        "sql",
        parents=[session_parser, output_parser],
        help="query tables and views in Spark SQL",
    )
    sql.add_argument("data_dir", help="a folder of input tables or of stored tables")
    sql.add_argument("query")
    sql.add_argument(
        "settings", **key_value_options, help="values for the query's :name parameters"
    )
    sql.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=DEFAULT_AS_OF,
        help="the day the views are for",
    )
    sql.set_defaults(command=_sql)
    return parser


def _parse_settings(
    func: Callable, pairs: Sequence[tuple[str, str]], supplied: Sequence[str]
) -> dict[str, object]:
    """Parse name/value pairs into keyword arguments for `func`, excluding those the command supplies itself."""
    parameters = {
        name: p
        for name, p in inspect.signature(func).parameters.items()
        if name not in supplied
    }
    kwargs = {}
    for name, value in pairs:
        if name not in parameters:
            valid_names = ", ".join(parameters) or "none"
            raise _UsageError(
                f"{func.__name__} has no argument {name!r}; it takes {valid_names}"
            )
        try:
            kwargs[name] = _ARGUMENT_PARSERS.get(
                parameters[name].annotation, json.loads
            )(value)
        except ValueError:
            raise _UsageError(f"cannot read {value!r} as a value for {name}") from None
    if missing := [
        name
        for name in get_required_arguments(func)
        if name in parameters and name not in kwargs
    ]:
        raise _UsageError(f"{func.__name__} needs {', '.join(missing)}")
    return kwargs


def _output_result(df: DataFrame, given: argparse.Namespace) -> None:
    if given.save:
        df.write.parquet(given.save)
    else:
        df.show(given.rows, truncate=60)
