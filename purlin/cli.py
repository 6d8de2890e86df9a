"""Command-line interface. See ``python -m purlin --help``."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence

from purlin.jobs import all_jobs
from purlin.operators.repair import (
    DEFAULT_REPAIR_RULES,
    RepairRule,
    rename_key,
    unquote_number,
)
from purlin.plans.ingest.load import MalformedFilesError, load
from purlin.plans.ingest.resume import ResumableLoad
from purlin.session import start_session
from purlin.streaming import loading, monitoring
from purlin.streaming.feed import read_feed
from purlin.tables import TABLES, TABLES_WITH_LINEAGE

log = logging.getLogger("purlin")

STREAMS = {
    "stage": loading.StagingStream,
    "tables": loading.TableStream,
    "current-roofs": loading.CurrentRoofStream,
    "hourly-status": monitoring.HourlyStatusStream,
    "drift": monitoring.SchemaDriftStream,
    "turnaround": monitoring.TurnaroundStream,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return the process exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    start_time = time.monotonic()
    try:
        options.command(options)
    except MalformedFilesError as error:
        log.error("%s", error)
        return 1
    log.info("Finished in %.1f seconds", time.monotonic() - start_time)
    return 0


def _run_load(options: argparse.Namespace) -> None:
    result = load(
        start_session(options.master),
        options.source,
        options.staging,
        options.output,
        rules=options.rules,
        tables=options.tables,
        single_file=options.single_file,
        strict=options.strict,
    )
    result.summary().show(truncate=False)
    if not result.skipped.isEmpty():
        result.skipped.show(truncate=False)


def _run_resume(options: argparse.Namespace) -> None:
    job = ResumableLoad(
        start_session(options.master),
        options.source,
        options.staging,
        options.output,
        rules=options.rules,
        single_file=options.single_file,
    )
    job.run(options.tables)
    job.summary(options.tables).show(truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    spark = start_session(options.master)
    job = STREAMS[options.stream](spark, options.root)
    job.start(read_feed(spark, options.feed), options.every).awaitTermination()


def _run_job(options: argparse.Namespace) -> None:
    result_df = all_jobs()[options.job](start_session(options.master), options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in sorted(all_jobs().items()):
        print(f"{name:27} {inspect.getdoc(job).splitlines()[0]}")


def _rule_arg_type(
    factory: Callable[[str, str, str], RepairRule],
) -> Callable[[str], RepairRule]:
    """Return an argparse type that parses ``left=right`` into a rule named after the argument."""

    def parse_rule(text: str) -> RepairRule:
        left, _, right = text.partition("=")
        try:
            return factory(text, left, right)
        except ValueError as error:
            raise argparse.ArgumentTypeError(str(error)) from error

    return parse_rule


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "purlin", description="Load and check roof site models."
    )
    parser.add_argument(
        "--master", help="Spark master URL, if spark-submit does not give one"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    for name, command, command_help in (
        ("load", _run_load, "stage a landing folder and write its eight tables as CSV"),
        (
            "resume",
            _run_resume,
            "the same load, continued from wherever an earlier run stopped",
        ),
    ):
        load_parser = subparsers.add_parser(name, help=command_help)
        load_parser.set_defaults(command=command, rules=list(DEFAULT_REPAIR_RULES))
        load_parser.add_argument(
            "source", help="a folder of JSON files, or a .parquet table of them"
        )
        load_parser.add_argument("staging", help="where the staged documents go")
        load_parser.add_argument("output", help="where the table folders go")
        load_parser.add_argument(
            "--single-file", action="store_true", help="one CSV file per table"
        )
        load_parser.add_argument(
            "--lineage",
            dest="tables",
            action="store_const",
            const=TABLES_WITH_LINEAGE,
            default=TABLES,
            help="add the roof id, file name and list positions to every row",
        )
        for flag, factory, metavar, flag_help in (
            (
                "--rename-key",
                rename_key,
                "WRONG=RIGHT",
                "also repair this misspelled key",
            ),
            (
                "--unquote",
                unquote_number,
                "KEY=NUMBER",
                "also repair this quoted number",
            ),
        ):
            arg_type = _rule_arg_type(factory)
            load_parser.add_argument(
                flag,
                dest="rules",
                action="append",
                type=arg_type,
                metavar=metavar,
                help=flag_help,
            )
        if command is _run_load:
            load_parser.add_argument(
                "--strict", action="store_true", help="fail on a malformed file"
            )

    stream_parser = subparsers.add_parser(
        "stream", help="keep tables current from a feed of deliveries"
    )
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "feed", help="a folder that receives Parquet files of deliveries"
    )
    stream_parser.add_argument(
        "root", help="where the stream keeps its tables and its progress"
    )
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    run_parser = subparsers.add_parser(
        "run", help="run one job on the standard tables of a data folder"
    )
    run_parser.set_defaults(command=_run_job)
    run_parser.add_argument(
        "job", choices=all_jobs(), metavar="job", help="a name from 'list'"
    )
    run_parser.add_argument("data_dir")
    run_parser.add_argument(
        "--output", help="write the result as Parquet to this new folder"
    )

    subparsers.add_parser("list", help="list the jobs for 'run'").set_defaults(
        command=_list_jobs
    )
    return parser
