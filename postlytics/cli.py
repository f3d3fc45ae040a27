"""The command line. Every command works in one home folder and prints JSON."""

from __future__ import annotations

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from postlytics.classifier.features import (
    INPUT_COLUMNS,
    METADATA_FEATURES,
    TermOptions,
    build_stop_words,
)
from postlytics.classifier.scoring import (
    PREDICTION_COLUMNS,
    score_requests,
    with_prediction,
)
from postlytics.classifier.store import ModelStore
from postlytics.functions.keywords import CLASS_NAMES, RULES
from postlytics.operators.analyses import ANALYSES
from postlytics.operators.reports import REPORTS
from postlytics.plans.ingest import Ingest
from postlytics.plans.line_json import load_prepared_json, prepare_cleaned_json
from postlytics.plans.modelling import train_and_save
from postlytics.plans.prepared import Load, load_prepared
from postlytics.plans.publishing import publish_reports, read_published_totals
from postlytics.plans.quarantine import quarantine_corrupt_lines
from postlytics.queries.catalogue import QUERIES
from postlytics.session import build_session
from postlytics.sources.exports import export_json, json_lines
from postlytics.sources.per_file import PerFileStore
from postlytics.sources.schemas import SCORE_REQUEST
from postlytics.sources.tables import literal_table
from postlytics.streaming.job import read_tick_stream
from postlytics.streaming.posts import PrepareDumpsJob

Arguments = argparse.Namespace


def ingest(spark: SparkSession, args: Arguments) -> list[dict]:
    """Clean and prepare the dump files that are new, changed or unfinished."""
    runs = _ingest(spark, args).run(args.redo)
    return [
        {"stage": run.stage, "action": run.action, "files": len(run.files)}
        for run in runs
    ]


def quarantine(spark: SparkSession, args: Arguments) -> dict:
    """Set the corrupt lines of the dump files aside for inspection."""
    rejected = quarantine_corrupt_lines(
        spark, args.landing, f"{args.home}/quarantine"
    ).rejected
    return {"corrupt_lines": rejected.count()}


def watch(spark: SparkSession, args: Arguments) -> dict:
    """Clean and prepare dump files as they land, into the same data as ingest."""
    job = PrepareDumpsJob(spark, f"{args.home}/watch", _ingest(spark, args))
    job.start(read_tick_stream(spark), args.every).awaitTermination()
    return {"posts": job.result().count()}


def prepare(spark: SparkSession, args: Arguments) -> dict:
    """Turn a folder of cleaned line JSON into a folder of prepared line JSON."""
    folder = f"{args.home}/prepared_json"
    return {
        "files": len(prepare_cleaned_json(spark, args.cleaned, folder)),
        "written_to": folder,
    }


def withdraw(spark: SparkSession, args: Arguments) -> dict:
    """Remove the posts that delete notices name from the stored data, and keep them out."""
    notices = spark.read.json(args.notices, "post_id long", mode="FAILFAST")
    rewritten = _ingest(spark, args).withdraw(notices)
    return {f"{output}_files": len(files) for output, files in rewritten.items()}


def report(spark: SparkSession, args: Arguments) -> list[dict]:
    """Print one of the standard reports."""
    build = REPORTS[args.report]
    parameters = {name: getattr(args, name) for name in _get_parameter_defaults(build)}
    return _collect_as_dicts(build(_load(spark, args).posts, **parameters))


def publish(spark: SparkSession, args: Arguments) -> list[dict]:
    """Write all standard reports as line JSON."""
    folder, given = f"{args.home}/reports", vars(args)
    parameters = {
        name: {key: given[f"{name}_{key}"] for key in _get_parameter_defaults(build)}
        for name, build in REPORTS.items()
    }
    publish_reports(_load(spark, args).posts, folder, parameters)
    return _collect_as_dicts(read_published_totals(spark, folder).orderBy("report"))


def analyse(spark: SparkSession, args: Arguments) -> dict:
    """Run an analysis on the prepared posts and write its result as line JSON."""
    return _save_result(
        ANALYSES[args.analysis](_load(spark, args).posts), args, args.analysis
    )


def export(spark: SparkSession, args: Arguments) -> dict:
    """Write the prepared posts as line JSON."""
    load = _load(spark, args)
    export_json(load.posts, f"{args.home}/exports", "posts")
    return {"files": len(load.files), "written_to": f"{args.home}/exports/posts"}


def train(spark: SparkSession, args: Arguments) -> dict:
    """Train, evaluate and save the classifier, replacing an earlier one."""
    options = TermOptions(args.min_df_tokens, args.vocab_size, args.binary_cv)
    load = _load(spark, args, INPUT_COLUMNS)
    store = _get_model_store(spark, args)
    train_and_save(
        load.posts, build_stop_words(spark), store, options, files_used=len(load.files)
    )
    saved = store.record()
    return {name: saved[name] for name in ("files_used", "options", "metrics")}


def predict(spark: SparkSession, args: Arguments) -> dict:
    """Classify one text with the saved classifier."""
    request = {
        name: getattr(args, name)
        for name in ("text_full", "hashtags_arr", *METADATA_FEATURES)
    }
    rows = literal_table(spark, [request], SCORE_REQUEST.toDDL())
    answer = with_prediction(rows, _get_model_store(spark, args).load())
    return _collect_as_dicts(answer.select(*PREDICTION_COLUMNS))[0]


def score(spark: SparkSession, args: Arguments) -> dict:
    """Classify line-JSON prediction requests with the saved classifier."""
    requests = spark.read.json(args.requests, SCORE_REQUEST, mode="FAILFAST")
    answers = score_requests(requests, _get_model_store(spark, args).load())
    export_json(answers.select("request_id", *PREDICTION_COLUMNS), args.home, "answers")
    return {"written_to": f"{args.home}/answers"}


def query(spark: SparkSession, args: Arguments) -> dict:
    """Run a named query over a folder of tables and write its result as line JSON."""
    run = QUERIES[args.query]
    if "model_folder" in inspect.signature(run).parameters:
        run = partial(run, model_folder=f"{args.home}/models")
    return _save_result(run(spark, args.tables), args, args.query)


def status(spark: SparkSession, args: Arguments) -> dict:
    """Show which prepared files exist, and whether a classifier does and how it was made."""
    files = PerFileStore(spark, f"{args.home}/prepared").file_names()
    return {
        "files_total": len(files),
        "first_files": files[:5],
        **_get_model_store(spark, args).status(),
    }


def labels(spark: SparkSession, args: Arguments) -> dict:
    """List the classes and their built-in keyword rules."""
    return {"classes": CLASS_NAMES, "keywords": [rule._asdict() for rule in RULES]}


def _ingest(spark: SparkSession, args: Arguments) -> Ingest:
    folders = (f"{args.home}/{name}" for name in ("cleaned", "previews", "prepared"))
    return Ingest(spark, args.landing, *folders)


def _save_result(result: DataFrame, args: Arguments, name: str) -> dict:
    export_json(result, f"{args.home}/results", name)
    return {"written_to": f"{args.home}/results/{name}"}


def _load(spark: SparkSession, args: Arguments, required: Sequence[str] = ()) -> Load:
    if args.from_json:
        return load_prepared_json(spark, args.from_json, args.files_limit, required)
    return load_prepared(spark, f"{args.home}/prepared", args.files_limit)


def _get_model_store(spark: SparkSession, args: Arguments) -> ModelStore:
    return ModelStore(spark, f"{args.home}/models")


def _collect_as_dicts(few_rows: DataFrame) -> list[dict]:
    return [json.loads(line) for (line,) in json_lines(few_rows).collect()]


def _get_parameter_defaults(build: Callable[..., DataFrame]) -> dict[str, int]:
    _, *parameters = inspect.signature(build).parameters.values()
    return {parameter.name: parameter.default for parameter in parameters}


def _get_help_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("%", "%%")


def _format_flag(name: str) -> str:
    return "--" + name.replace("_", "-")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="postlytics", description=__doc__)
    parser.add_argument(
        "--home", required=True, help="folder for all data, reports and models"
    )
    parser.set_defaults(landing="")
    commands = parser.add_subparsers(required=True, metavar="command")

    dumps = argparse.ArgumentParser(add_help=False)
    dumps.add_argument("landing", help="folder of line-JSON dump files")
    posts = argparse.ArgumentParser(add_help=False)
    posts.add_argument(
        "--files-limit", type=int, default=0, help="use only the first N files"
    )
    posts.add_argument(
        "--from-json", metavar="FOLDER", help="load prepared line JSON instead"
    )

    def command(
        run: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=_get_help_summary(run), parents=parents
        )
        added.set_defaults(run=run)
        return added

    command(ingest, dumps).add_argument(
        "--redo",
        nargs="+",
        default=(),
        metavar="FILE",
        help="process these even if unchanged",
    )
    command(quarantine, dumps)
    command(watch, dumps).add_argument("--every", help="keep running, e.g. '1 minute'")
    command(prepare).add_argument("cleaned", help="folder of cleaned line-JSON files")
    command(withdraw).add_argument(
        "notices", help="line-JSON notices, each with a post_id"
    )

    reports = command(report).add_subparsers(
        required=True, dest="report", metavar="report"
    )
    publishing = command(publish, posts)
    for name, build in REPORTS.items():
        one = reports.add_parser(name, help=_get_help_summary(build), parents=[posts])
        for parameter, default in _get_parameter_defaults(build).items():
            number = {
                "type": int,
                "default": default,
                "metavar": "N",
                "help": f"default {default}",
            }
            one.add_argument(_format_flag(parameter), **number)
            publishing.add_argument(_format_flag(f"{name}_{parameter}"), **number)
    analyses = command(analyse).add_subparsers(
        required=True, dest="analysis", metavar="analysis"
    )
    for name, analysis in ANALYSES.items():
        analyses.add_parser(name, help=_get_help_summary(analysis), parents=[posts])
    command(export, posts)

    training = command(train, posts)
    defaults = TermOptions()
    training.add_argument("--min-df-tokens", type=int, default=defaults.min_df_tokens)
    training.add_argument("--vocab-size", type=int, default=defaults.vocab_size)
    training.add_argument(
        "--binary-cv", action=argparse.BooleanOptionalAction, default=True
    )

    predicting = command(predict)
    predicting.add_argument("text_full", metavar="text")
    predicting.add_argument("--hashtags", dest="hashtags_arr", nargs="+", metavar="TAG")
    for trait in METADATA_FEATURES:
        predicting.add_argument(_format_flag(trait), type=float)
    command(score).add_argument(
        "requests", help="file or folder of requests, each with an id"
    )

    queries = command(query).add_subparsers(
        required=True, dest="query", metavar="query"
    )
    for name, run in QUERIES.items():
        queries.add_parser(name, help=_get_help_summary(run)).add_argument(
            "tables", help="folder of tables"
        )
    command(status)
    command(labels)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    try:
        result = args.run(spark or build_session(), args)
    except (ValueError, FileNotFoundError) as problem:
        print(f"postlytics: {problem}", file=sys.stderr)
        return 1
    print(json.dumps(result, indent=2, ensure_ascii=False))
    return 0
