"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import inspect
import logging
import sys
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfwise.functions.ratings import LIKED_THRESHOLD, format_score
from shelfwise.jobs import export, train
from shelfwise.jobs.end_to_end import run_all
from shelfwise.jobs.ingest import import_ratings
from shelfwise.jobs.prepare import prepare
from shelfwise.jobs.serve import ServingTables
from shelfwise.model.settings import AlsSettings
from shelfwise.operators import splits
from shelfwise.operators.activity import MIN_RATINGS
from shelfwise.operators.popularity import MIN_RATERS
from shelfwise.operators.ranking import DEFAULT_TOP_N
from shelfwise.plans import named_queries
from shelfwise.session import build_session
from shelfwise.sources import csv_files, files
from shelfwise.sources.model_store import load_model
from shelfwise.streaming import deliveries

Command = Callable[[SparkSession, Namespace], DataFrame | None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand and return the exit code. Invalid input is reported without a traceback."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    spark = build_session(args.master)
    try:
        result = args.command(spark, args)
        if result is not None and args.save:
            files.write_table(result, args.save)
        elif result is not None:
            _format_for_display(result).show(args.show, truncate=60)
    except (FileNotFoundError, ValueError) as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _format_for_display(df: DataFrame) -> DataFrame:
    rating_cols = {"rating", "avg_rating"} & {
        name for name, dtype in df.dtypes if dtype == "double"
    }
    return df.withColumns({name: format_score(df[name], 2) for name in rating_cols})


def _prepare(spark: SparkSession, args: Namespace) -> None:
    """Turn the raw catalog and ratings files into the prepared ratings file."""
    prepared = prepare(
        spark,
        args.catalog,
        args.ratings,
        args.output,
        args.min_user,
        args.min_item,
        args.multiline,
    )
    print(f"{prepared.rows} prepared ratings")


def _import(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load a ratings file that another tool prepared, and count its records by status."""
    return import_ratings(spark, args.prepared, args.output).groupBy("status").count()


def _watch(spark: SparkSession, args: Namespace) -> None:
    """Clean the raw rating files in a landing folder that have not been cleaned yet."""
    raw_stream = csv_files.stream_raw_ratings(spark, args.landing, args.multiline)
    job = deliveries.ingest(raw_stream, args.output)
    if args.follow:
        job.start().awaitTermination()
    else:
        job.catch_up()


def _evaluate(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train on prepared ratings, save the model and report its held-out metrics."""
    return train.train_and_evaluate(
        spark, args.prepared, args.model, _build_experiment(args)
    ).metrics


def _train(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train and evaluate, then export every user's best books."""
    return train.train_and_recommend(
        spark,
        args.prepared,
        args.model,
        args.output,
        _build_experiment(args),
        args.single_file,
    ).metrics


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export every user's best books from a saved model."""
    model = load_model(spark, args.model)
    ratings = csv_files.read_ratings(spark, args.prepared)
    files.require_disjoint_paths(spark, args.output, [args.model, args.prepared])
    export.export_recommendations(
        model, ratings, args.output, args.k, args.unseen, args.single_file
    )


def _build_serving(spark: SparkSession, args: Namespace) -> None:
    """Store the tables that recommend, search and popular answer from."""
    ServingTables.build(spark, args.prepared, args.recommendations, args.output)


def _run_all(spark: SparkSession, args: Namespace) -> None:
    """Go from the raw files to the serving tables; run it again to resume."""
    paths = args.catalog, args.ratings, args.output
    run_all(
        spark,
        *paths,
        args.min_user,
        args.min_item,
        _build_experiment(args),
        args.multiline,
    )


def _recommend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the recommendations for a user id, or for a table of requests."""
    requests = spark.read.parquet(args.requests) if args.requests else args.user
    return (
        ServingTables.open(spark, args.tables)
        .recommend(requests)
        .orderBy("request_id", "pos")
    )


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find a title, its fans and what else they liked, or else suggest another spelling."""
    requests = spark.read.parquet(args.requests) if args.requests else args.query
    tables = ServingTables.open(spark, args.tables)
    results = tables.search(requests, args.like, args.k, args.literal)
    if args.query and results.isEmpty():
        return tables.suggest(args.query)
    return results.orderBy("request_id", "section", "pos")


def _popular(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the most rated and the best rated books."""
    return ServingTables.open(spark, args.tables).popular(args.k, args.min_raters)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a folder of Parquet tables."""
    query = named_queries()[args.name]
    if args.output is None:
        return query(spark, args.data)
    if "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.name} takes no --output; use --save to keep its result"
        )
    files.require_disjoint_paths(spark, args.output, [args.data])
    return query(spark, args.data, args.output)


def _build_experiment(args: Namespace) -> train.Experiment:
    als = AlsSettings(args.rank, args.iterations, args.reg, args.seed)
    return train.Experiment(
        als, args.split, args.train_percent, args.k, args.relevant_from
    )


def _path(description: str) -> dict:
    return {"required": True, "metavar": "PATH", "help": description}


def _option_kwargs(default: object, description: str, **kwargs: object) -> dict:
    return {"type": type(default), "default": default, "help": description, **kwargs}


def _flag_kwargs(description: str) -> dict:
    return {"action": "store_true", "help": description}


_OPTIONS = {
    "catalog": _path("catalog CSV with ISBN and Book-Title"),
    "ratings": _path("ratings CSV with User-ID, ISBN and Book-Rating"),
    "landing": _path("folder of CSVs with User-ID, ISBN and Book-Rating"),
    "prepared": _path("prepared ratings CSV"),
    "recommendations": _path("exported recommendations CSV"),
    "model": _path("model folder"),
    "tables": _path("folder of serving tables"),
    "data": _path("folder with one <table>.parquet per input table"),
    "output": _path("folder to write"),
    "min-user": _option_kwargs(MIN_RATINGS, "ratings that a user needs"),
    "min-item": _option_kwargs(MIN_RATINGS, "ratings that a book needs"),
    "multiline": _flag_kwargs(
        "allow line breaks inside the values of the ratings file"
    ),
    "follow": _flag_kwargs("keep running and pick up new files every minute"),
    "rank": _option_kwargs(AlsSettings.rank, "length of the vectors"),
    "iterations": _option_kwargs(AlsSettings.iterations, "alternations of the fit"),
    "reg": _option_kwargs(AlsSettings.reg, "weight of the penalty"),
    "seed": _option_kwargs(AlsSettings.seed, "seed of the split and the fit"),
    "split": _option_kwargs(
        train.Experiment.split, "how to split", choices=splits.METHODS
    ),
    "train-percent": _option_kwargs(
        splits.TRAIN_PERCENT, "share of the ratings that train"
    ),
    "relevant-from": _option_kwargs(
        train.Experiment.relevant_from, "least relevant test rating"
    ),
    "k": _option_kwargs(DEFAULT_TOP_N, "length of a list"),
    "unseen": _flag_kwargs("leave out the books that a user has rated"),
    "single-file": _flag_kwargs("write one CSV file instead of several"),
    "like": _option_kwargs(LIKED_THRESHOLD, "least rating that counts as a like"),
    "literal": _flag_kwargs(
        "take the query as plain text, not as a regular expression"
    ),
    "min-raters": _option_kwargs(MIN_RATERS, "raters that a best rated book needs"),
    "show": _option_kwargs(40, "result rows to print"),
    "save": {
        "metavar": "PATH",
        "help": "write the whole result as Parquet instead of printing",
    },
}
_RAW = ("catalog", "ratings", "output", "min-user", "min-item", "multiline")
_FIT = (
    "rank",
    "iterations",
    "reg",
    "seed",
    "split",
    "train-percent",
    "relevant-from",
    "k",
)
_RESULT = ("show", "save")


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "shelfwise", description="Book ratings analytics and recommendations."
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *options: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for option in options:
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
        return subparser

    def add_request_args(subparser: ArgumentParser, name: str) -> None:
        group = subparser.add_mutually_exclusive_group(required=True)
        group.add_argument(f"--{name}", help=f"one {name}, as typed")
        group.add_argument(
            "--requests", metavar="PATH", help=f"Parquet with request_id, {name}_text"
        )

    add_command("prepare", _prepare, *_RAW)
    add_command("import", _import, "prepared", "output", *_RESULT)
    add_command("watch", _watch, "landing", "output", "multiline", "follow")
    add_command("evaluate", _evaluate, "prepared", "model", *_FIT, *_RESULT)
    add_command(
        "train", _train, "prepared", "model", "output", "single-file", *_FIT, *_RESULT
    )
    add_command(
        "export", _export, "prepared", "model", "output", "k", "unseen", "single-file"
    )
    add_command(
        "build-serving", _build_serving, "prepared", "recommendations", "output"
    )
    add_command("run-all", _run_all, *_RAW, *_FIT)
    add_request_args(add_command("recommend", _recommend, "tables", *_RESULT), "user")
    add_request_args(
        add_command("search", _search, "tables", "k", "like", "literal", *_RESULT),
        "query",
    )
    add_command("popular", _popular, "tables", "k", "min-raters", *_RESULT)
    query_parser = add_command("query", _query, "data", *_RESULT)
    query_parser.add_argument(
        "name", choices=sorted(named_queries()), metavar="NAME", help="%(choices)s"
    )
    query_parser.add_argument(
        "--output", metavar="PATH", help="lasting folder for what the job stores"
    )
    return parser
