"""The command line: find and run analyses, query a data folder, or snapshot the database."""

import argparse
import inspect
import json
import logging
import shlex
from collections.abc import Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from growthledger.catalog import Analysis, get_analyses, get_subjects
from growthledger.session import build_session
from growthledger.sources.database import Database, extract_snapshot
from growthledger.sources.published import publish
from growthledger.sources.tables import register_views


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("growthledger").setLevel(logging.INFO)
    if args.command == "list":
        for name, analysis in sorted(get_analyses(args.subject).items()):
            print(f"{name:32}{inspect.getdoc(analysis).splitlines()[0]}")
    elif args.command == "describe":
        analysis = _find_analysis(parser, args.analysis)
        print(inspect.getdoc(analysis))
        for name, default in _get_parameter_defaults(analysis).items():
            print(f"  --set {name}={shlex.quote(json.dumps(default))}")
    elif args.command == "sql":
        spark = build_session(args.master)
        register_views(spark, args.input)
        spark.sql(args.query).show(args.rows, truncate=False)
    elif args.command == "extract":
        properties = json.loads(args.properties.read_text()) if args.properties else {}
        database = Database(args.url, args.schema, properties)
        spark = build_session(args.master)
        print(
            extract_snapshot(
                spark, database, args.output, loaded_after=args.loaded_after
            )
        )
    else:
        _run_command(parser, args)


def _find_analysis(parser: argparse.ArgumentParser, name: str) -> Analysis:
    analyses = get_analyses()
    if name not in analyses:
        parser.error(f"there is no analysis {name}; see the list command")
    return analyses[name]


def _get_parameter_defaults(analysis: Analysis) -> dict[str, object]:
    """Return the parameters that ``--set`` can override, with their defaults."""
    return {
        name: parameter.default
        for name, parameter in inspect.signature(analysis).parameters.items()
        if name not in ("spark", "data_dir", "output_dir")
    }


def _run_command(parser: argparse.ArgumentParser, args: argparse.Namespace) -> None:
    analysis = _find_analysis(parser, args.analysis)
    parameters = dict(args.set)
    allowed_names = set(_get_parameter_defaults(analysis))
    if not allowed_names.issuperset(parameters):
        parser.error(
            f"{args.analysis} takes {', '.join(sorted(allowed_names)) or 'no parameters'}"
        )
    spark = build_session(args.master)
    result_df = run(spark, analysis, args.input, args.output, **parameters)
    if args.output is None:
        result_df.show(args.rows, truncate=False)


def run(
    spark: SparkSession,
    analysis: Analysis,
    data_dir: str,
    output_dir: str | None,
    **parameters,
) -> DataFrame:
    """Run an analysis, optionally publishing to ``output_dir/<name>`` if it writes no tables."""
    if "output_dir" in inspect.signature(analysis).parameters:
        return analysis(spark, data_dir, output_dir=output_dir, **parameters)
    result_df = analysis(spark, data_dir, **parameters)
    return (
        publish(result_df, f"{output_dir}/{analysis.__name__}")
        if output_dir
        else result_df
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="growthledger", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    list_parser = subparsers.add_parser(
        "list", help="list the analyses, or those of one subject"
    )
    list_parser.add_argument("subject", nargs="?", choices=sorted(get_subjects()))
    describe_parser = subparsers.add_parser(
        "describe", help="explain an analysis and its parameters"
    )
    describe_parser.add_argument("analysis")
    run_parser = subparsers.add_parser("run", help="run an analysis")
    run_parser.add_argument("analysis")
    run_parser.add_argument(
        "--output", help="where to publish; without it the first rows are shown"
    )
    run_parser.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the analysis, as JSON or plain text",
    )
    sql_parser = subparsers.add_parser(
        "sql", help="show a Spark SQL query over the input tables"
    )
    sql_parser.add_argument("query")

    extract_parser = subparsers.add_parser(
        "extract", help="snapshot the database and print the folder"
    )
    extract_parser.add_argument("--url", required=True, help="the JDBC URL")
    extract_parser.add_argument(
        "--schema", help="the database schema that holds the tables"
    )
    extract_parser.add_argument(
        "--properties", type=Path, help="a JSON file with user and password"
    )
    extract_parser.add_argument(
        "--output", required=True, help="where snapshots are kept"
    )
    extract_parser.add_argument(
        "--loaded-after",
        type=datetime.fromisoformat,
        help="copy only the loads after this time",
    )
    for subparser in (run_parser, sql_parser):
        subparser.add_argument(
            "--input", required=True, help="the folder of input tables"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="how many rows to show"
        )
    for subparser in (run_parser, sql_parser, extract_parser):
        subparser.add_argument(
            "--master", help="the Spark master, unless spark-submit sets it"
        )
    return parser


def _parameter(text: str) -> tuple[str, object]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value
