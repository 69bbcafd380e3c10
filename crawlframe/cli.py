"""Command-line interface: one subcommand per job, with options generated from the job's parameters.

A job that stops early or misses its target exits with status 3. A streaming job blocks until its query terminates.
"""

import argparse
import inspect
import logging
from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from crawlframe.config import Paths, expand_path, load_selection, parse_tiers
from crawlframe.operators.selection import Selection
from crawlframe.plans import (
    curation,
    end_to_end,
    graph,
    incremental,
    languages,
    offsets,
    tiers,
    topics,
    validation,
)
from crawlframe.queries.catalog import QUERIES
from crawlframe.sources.datasets import write_dataset
from crawlframe.streaming import ingest, summaries
from crawlframe.streaming.runs import FileStreamSource

EXIT_INCOMPLETE = 3

# ``--conf`` overrides these.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


class Command(NamedTuple):
    """A subcommand: its job, option name overrides keyed by parameter name, and an optional help epilog."""

    job: Callable
    renamed: Mapping[str, str] = {}
    epilog: str | None = None


def run_query(
    spark: SparkSession, name: str, tables: str, out: str | None = None, rows: int = 20
) -> None:
    """Run a predefined query on a directory of tables, and write the result or show its first rows."""
    if name not in QUERIES:
        raise ValueError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    result_df = QUERIES[name](spark, tables)
    if out:
        write_dataset(result_df, out)
    else:
        result_df.show(rows, truncate=80)


_QUERY_LIST = "\n".join(
    f"  {name}: {inspect.getdoc(query).splitlines()[0]}"
    for name, query in QUERIES.items()
)

COMMANDS = {
    "filter-index": Command(offsets.filter_index, {"selection": "crawl"}),
    "generate-tiers": Command(offsets.generate_tiers, {"cdx": "input"}),
    "fraction-tiers": Command(offsets.generate_fraction_tiers, {"selection": "crawl"}),
    "convert-cdx": Command(offsets.convert_cdx, {"cdx": "input"}),
    "parse-archives": Command(curation.parse_archives),
    "stage-and-parse": Command(curation.stage_and_parse),
    "parse-tiers": Command(tiers.parse_tiers),
    "parse-in-batches": Command(curation.parse_in_batches),
    "retry-failed": Command(curation.retry_failed_pages),
    "replace-crawl": Command(curation.replace_crawl),
    "validate": Command(validation.validate_curated, {"curated": "input"}),
    "snapshot-schema": Command(validation.snapshot_schema),
    "check-schema": Command(validation.check_schema),
    "train-languages": Command(languages.train_languages),
    "relabel-languages": Command(languages.relabel_languages),
    "build-features": Command(topics.build_features),
    "weigh-features": Command(topics.build_tfidf_features),
    "run-topics": Command(topics.run_topics),
    "score-crawl": Command(topics.score_crawl),
    "report-topics": Command(topics.report_topics),
    "tier-topics": Command(tiers.fit_tier_topics),
    "build-links": Command(graph.build_links),
    "report-links": Command(graph.report_links),
    "rank-domains": Command(graph.rank_domains),
    "rank-hosts": Command(graph.rank_hosts),
    "merge-edges": Command(incremental.merge_edges),
    "upsert-latest": Command(incremental.upsert_latest_pages),
    "index-to-edges": Command(end_to_end.index_to_edges, {"selection": "crawl"}),
    "cdx-to-curated": Command(end_to_end.cdx_to_curated, {"cdx": "input"}),
    "archives-to-topics": Command(end_to_end.archives_to_topics),
    "stream-cdx": Command(ingest.stream_cdx_offsets),
    "stream-parse": Command(ingest.stream_parse_archives),
    "stream-edges": Command(summaries.stream_domain_edges),
    "stream-health": Command(summaries.stream_parse_health),
    "stream-lifetimes": Command(summaries.stream_domain_lifetimes),
    "query": Command(run_query, epilog=f"queries:\n{_QUERY_LIST}"),
}

# argparse settings by parameter annotation. Any other option is parsed as a name or a path.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": "store_true"},
    int: {"type": int},
    int | None: {"type": int},
    float: {"type": float},
    Sequence[str]: {"nargs": "+"},
    Mapping[str, int]: {"nargs": "+", "metavar": "NAME=COUNT"},
    Mapping[str, float]: {"nargs": "+", "metavar": "NAME=FRACTION"},
    Paths: {"metavar": "PATHS_YAML"},
    Selection: {"metavar": "CRAWL_YAML"},
}
_LOADERS = {
    Mapping[str, int]: parse_tiers,
    Mapping[str, float]: lambda specs: parse_tiers(specs, float),
    Paths: Paths.load,
    Selection: load_selection,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command in ``argv`` and return its exit status."""
    parser = _build_parser()
    args = vars(parser.parse_args(argv))
    job = COMMANDS[args["command"]].job
    try:
        job_kwargs = {
            p.name: _load_argument(p, args)
            for p in _get_job_parameters(job)
            if p.name in args
        }
        spark_conf = SESSION_DEFAULTS | dict(
            setting.split("=", 1) for setting in args["conf"]
        )
    except (OSError, ValueError) as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"crawlframe {args['command']}").config(
        map=spark_conf
    )
    result = job(SparkSession.getActiveSession() or builder.getOrCreate(), **job_kwargs)
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    return EXIT_INCOMPLETE if result is False else 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="crawlframe", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (job, option_names, epilog) in COMMANDS.items():
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=epilog,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in _get_job_parameters(job):
            show_default = (
                isinstance(parameter.default, int | float | str)
                and parameter.default is not False
            )
            subparser.add_argument(
                f"--{option_names.get(parameter.name, parameter.name)}",
                dest=parameter.name,
                required=parameter.default is parameter.empty,
                default=argparse.SUPPRESS,
                help=f"default: {parameter.default}" if show_default else None,
                **_ARGPARSE_KWARGS_BY_TYPE.get(
                    parameter.annotation, {"type": expand_path}
                ),
            )
            if parameter.annotation is FileStreamSource:
                subparser.add_argument(
                    "--files_per_batch",
                    type=int,
                    default=FileStreamSource.files_per_batch,
                )
                subparser.add_argument(
                    "--interval",
                    help='keep watching at this interval, such as "1 minute"',
                )
        subparser.add_argument(
            "--conf",
            action="append",
            default=[],
            metavar="KEY=VALUE",
            help="a Spark setting",
        )
    return parser


def _get_job_parameters(job: Callable) -> list[inspect.Parameter]:
    return [
        parameter
        for parameter in inspect.signature(job).parameters.values()
        if parameter.name != "spark"
    ]


def _load_argument(parameter: inspect.Parameter, args: dict) -> object:
    value = args[parameter.name]
    if parameter.annotation is FileStreamSource:
        return FileStreamSource(value, args["files_per_batch"], args["interval"])
    return (
        _LOADERS[parameter.annotation](value)
        if parameter.annotation in _LOADERS
        else value
    )
