"""Command-line interface for starting streaming jobs and running queries on a data directory."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rillway.jobs.discounts import DEFAULT_TERMS
from rillway.launcher import JOBS, TOPIC_JOBS, launch, launch_between_topics
from rillway.operators.interval import JoinWindow
from rillway.queries import get_query_catalogue
from rillway.sources.topics import Location
from rillway.streaming.runner import CheckpointConfig, await_completion


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = parser.parse_args(argv)
    logging.basicConfig(level=logging.WARNING)
    try:
        options.run(options)
    except (ValueError, AnalysisException) as error:
        parser.exit(2, f"rillway: {error}\n")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rillway", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("jobs", help="list the streaming jobs").set_defaults(
        run=_list_jobs
    )
    subparsers.add_parser("queries", help="list the queries").set_defaults(
        run=_list_queries
    )

    key_value_kwargs = {
        "action": "append",
        "type": _parse_key_value,
        "default": [],
        "metavar": "NAME=VALUE",
    }
    job_parser = argparse.ArgumentParser(add_help=False)
    job_parser.add_argument(
        "--input", help="the path of one of the job's inputs", **key_value_kwargs
    )
    job_parser.add_argument(
        "--progress", required=True, help="folder for the job's position and state"
    )
    job_parser.add_argument(
        "--format", default="parquet", help="format of the inputs, or of the source"
    )
    job_parser.add_argument(
        "--output-format", default="parquet", help="of the outputs, or of the sink"
    )
    job_parser.add_argument(
        "--read-option",
        help="such as maxBytesPerTrigger=1000000000",
        **key_value_kwargs,
    )
    job_parser.add_argument(
        "--alias",
        help="a producer's name for a field: name=clientname",
        **key_value_kwargs,
    )
    job_parser.add_argument(
        "--time-rule",
        help="per topic: coupon=payload or coupon=metadata",
        **key_value_kwargs,
    )
    job_parser.add_argument(
        "--every", help="keep running, with a batch every '10 seconds' or the like"
    )
    job_parser.add_argument(
        "--state-partitions", type=int, help="fixed on the first start"
    )
    job_parser.add_argument(
        "--window-ms",
        type=int,
        nargs=2,
        metavar=("BEFORE", "AFTER"),
        help="bounds of an offer",
    )

    start_parser = subparsers.add_parser(
        "start", parents=[job_parser], help="start or resume a streaming job"
    )
    start_parser.add_argument("job", choices=JOBS, metavar="job")
    start_parser.add_argument(
        "--output", help="the path of one of the job's outputs", **key_value_kwargs
    )
    start_parser.add_argument(
        "--final", action="store_true", help="settle and close the full_price job"
    )
    start_parser.set_defaults(run=_run_job)

    relay_parser = subparsers.add_parser(
        "relay", parents=[job_parser], help="run a job between named topics"
    )
    relay_parser.add_argument("job", choices=TOPIC_JOBS, metavar="job")
    relay_parser.add_argument(
        "--topic",
        help="the topic of one of the job's inputs or outputs",
        **key_value_kwargs,
    )
    relay_parser.add_argument(
        "--source", required=True, help="an archive folder, or a broker's servers"
    )
    relay_parser.add_argument(
        "--sink", required=True, help="a folder of topics, or a broker's servers"
    )
    relay_parser.set_defaults(run=_run_topic_job)

    counts_parser = subparsers.add_parser(
        "counts", help="show what a job has read and skipped so far"
    )
    counts_parser.add_argument("--progress", required=True)
    counts_parser.set_defaults(run=_print_counts)

    query_parser = subparsers.add_parser("query", help="run a query over a data folder")
    query_parser.add_argument("name", choices=get_query_catalogue(), metavar="name")
    query_parser.add_argument(
        "--data", required=True, help="folder that holds the tables"
    )
    query_parser.add_argument(
        "--output", help="new folder for the result; otherwise a few rows are shown"
    )
    query_parser.set_defaults(run=_run_query)
    return parser


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _print_summaries(functions: Mapping[str, Callable]) -> None:
    summaries = (
        func.__doc__.splitlines()[0].replace("``", "") for func in functions.values()
    )
    print("".join(map("{}\n    {}\n".format, functions, summaries)), end="")


def _list_jobs(options: argparse.Namespace) -> None:
    _print_summaries(
        {
            f"{name}: {', '.join(job.inputs)} -> {', '.join(job.outputs)}": job.start
            for name, job in JOBS.items()
        }
    )


def _list_queries(options: argparse.Namespace) -> None:
    _print_summaries(get_query_catalogue())


def _run_job(options: argparse.Namespace) -> None:
    spark = SparkSession.builder.appName(f"rillway {options.job}").getOrCreate()
    read_args = options.format, dict(options.read_option), dict(options.alias)
    inputs = {name: Location(path, *read_args) for name, path in options.input}
    outputs = {
        name: Location(path, options.output_format) for name, path in options.output
    }
    job_kwargs = _parse_terms_option(options) | (
        {"final": True} if options.final else {}
    )
    query = launch(
        spark, options.job, inputs, outputs, _progress(options), **job_kwargs
    )
    print(json.dumps(asdict(await_completion(query))))


def _run_topic_job(options: argparse.Namespace) -> None:
    query = launch_between_topics(
        SparkSession.builder.appName(f"rillway {options.job}").getOrCreate(),
        options.job,
        dict(options.topic),
        Location(options.source, options.format, dict(options.read_option)),
        Location(options.sink, options.output_format),
        {
            name: Location(path, aliases=dict(options.alias))
            for name, path in options.input
        },
        _progress(options),
        **_parse_terms_option(options),
    )
    print(json.dumps(asdict(await_completion(query))))


def _print_counts(options: argparse.Namespace) -> None:
    print(
        json.dumps(
            CheckpointConfig(options.progress).counts(
                SparkSession.builder.getOrCreate()
            )
        )
    )


def _progress(options: argparse.Namespace) -> CheckpointConfig:
    return CheckpointConfig(options.progress, options.every, options.state_partitions)


def _parse_terms_option(options: argparse.Namespace) -> dict[str, object]:
    """Build the ``terms`` kwarg for discount jobs from CLI overrides; empty if there are none."""
    overrides: dict[str, object] = {}
    if options.window_ms:
        overrides["window"] = JoinWindow(*options.window_ms)
    if options.time_rule:
        overrides["time_rules"] = dict(options.time_rule)
    return {"terms": replace(DEFAULT_TERMS, **overrides)} if overrides else {}


def _run_query(options: argparse.Namespace) -> None:
    spark = SparkSession.builder.appName(f"rillway {options.name}").getOrCreate()
    result = get_query_catalogue()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()
