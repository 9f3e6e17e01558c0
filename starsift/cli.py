"""Product-review analytics on Spark. Inputs are Parquet tables; outputs are folders."""

import argparse
import inspect
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, current_timestamp, lit

from starsift.functions import paths, prompts
from starsift.functions.text import STOP_WORDS
from starsift.operators.generation import LiveModel, Model, RecordedModel
from starsift.operators.keywords import MAX_COUNT, KeywordRules
from starsift.operators.words import WordRules
from starsift.plans import collect, consolidate, dispatch, maintain, summarize
from starsift.queries.catalog import Query, all_queries
from starsift.session import build_session
from starsift.sources import review_files, summary_files, tables
from starsift.streaming import reviews as review_streams
from starsift.streaming import triggers
from starsift.streaming.summaries import LiveSummaries, StoredFileSummaries
from starsift.streaming.views import LiveView

logger = logging.getLogger(__name__)

Args = argparse.Namespace
Parser = argparse.ArgumentParser
CommandFactory = Callable[..., Parser]

# Input tables, keyed by the CLI option that gives their location.
INPUT_TABLES = {
    "reviews": tables.RAW_REVIEWS,
    "uploads": tables.RAW_FILES,
    "notifications": tables.NOTIFICATIONS,
    "runs": tables.SCRAPE_RUNS,
    "pages": tables.REVIEW_PAGES,
}

# Result tables maintained by streaming queries, as (view class, description, *input options).
STREAMING_VIEWS = {
    "requests": (
        triggers.EventRequests,
        "one request per storage event",
        "notifications",
    ),
    "outcomes": (
        triggers.HourlyOutcomes,
        "hourly counts of deliveries",
        "notifications",
    ),
    "bursts": (
        triggers.UploadBursts,
        "the bursts of notifications per file",
        "notifications",
    ),
    "lag": (
        triggers.TriggerLag,
        "each upload's notification delay",
        "uploads",
        "notifications",
    ),
    "pages": (review_streams.CollectedReviews, "each run's distinct reviews", "pages"),
    "uploads": (review_streams.CurrentReviews, "the reviews of every file", "uploads"),
    "keywords": (
        review_streams.CurrentKeywords,
        "word counts and keyword lists",
        "reviews",
    ),
    "alerts": (
        review_streams.NegativeAlerts,
        "alerts for mostly negative weeks",
        "reviews",
    ),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if none is provided."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    args.run(spark or build_session(dict(args.conf)), args)


def build_parser() -> Parser:
    """Build the argument parser with all subcommands and their options."""
    parser = Parser(prog="starsift", description=__doc__)
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, help_text: str, *inputs: str
    ) -> Parser:
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        for option in inputs:
            table_name = INPUT_TABLES[option].name
            command.add_argument(
                f"--{option}", required=True, help=f"location of {table_name}"
            )
        command.add_argument("--output", required=True, help="the folder to write to")
        command.set_defaults(run=handler)
        return command

    _add_job_commands(add_command)
    _add_stream_commands(add_command)
    _add_query_commands(
        subparsers.add_parser("query", help="Run a report on a folder with all tables.")
    )
    return parser


def _add_job_commands(add_command: CommandFactory) -> None:
    add_command(
        "collect",
        _run_collect,
        "Write review files from stored pages.",
        "runs",
        "pages",
    )
    add_command(
        "export", _run_export, "Write review files from the archive.", "reviews"
    )
    add_command(
        "dispatch",
        _run_dispatch,
        "Turn notifications into summary requests.",
        "notifications",
    )

    command = add_command(
        "summarize",
        _run_summarize,
        "Summarise the newest usable upload of each product.",
    )
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--uploads", help="location of raw_files")
    source_group.add_argument("--files", help="a JSON review file, or a folder of them")
    command.add_argument(
        "--bucket", help="the bucket of --files, if the requests name several"
    )
    _add_request_options(command)
    _add_summary_options(command)

    help_text = "Summarise requested files in the storage --output, which has a folder per bucket."
    command = add_command("summarize-stored", _run_summarize_stored, help_text)
    _add_request_options(command.add_mutually_exclusive_group(required=True))
    _add_summary_options(command)

    help_text = "Merge the reviews of all sources into one table."
    add_command(
        "consolidate",
        _run_consolidate,
        help_text,
        "reviews",
        "uploads",
        "runs",
        "pages",
    )

    command = add_command(
        "backfill", _run_backfill, "Summarise every product of the archive.", "reviews"
    )
    _add_summary_options(command)

    command = add_command(
        "chain",
        _run_chain,
        "Collect review files, then summarise them.",
        "runs",
        "pages",
    )
    _add_summary_options(command)

    command = add_command(
        "refresh",
        _run_refresh,
        "Summarise uploads newer than their summary.",
        "uploads",
    )
    command.add_argument(
        "--seed", help="location of stored_summaries, to start a new store from"
    )
    _add_summary_options(command)

    command = add_command(
        "repair", _run_repair, "Ask again for pros and cons whose call failed."
    )
    command.add_argument(
        "--rescan", action="store_true", help="also find others' documents"
    )
    _add_model_options(command)


def _add_stream_commands(add_command: CommandFactory) -> None:
    help_text = "Rewrite a summary whenever its file is announced."
    command = add_command(
        "watch-summaries", _watch_summaries, help_text, "notifications"
    )
    command.add_argument(
        "--uploads",
        help="location of raw_files; without it, files are read from OUTPUT/BUCKET/KEY",
    )
    _add_summary_options(command)
    _add_stream_options(command)
    for name, (view_cls, description, *inputs) in STREAMING_VIEWS.items():
        handler = partial(_watch_view, view_cls, inputs)
        _add_stream_options(
            add_command(
                f"watch-{name}", handler, f"Keep {description} current.", *inputs
            )
        )


def _add_query_commands(parent: Parser) -> None:
    subparsers = parent.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        help_text = inspect.getdoc(query).replace("``", "")
        command = subparsers.add_parser(name, help=help_text, description=help_text)
        command.add_argument(
            "--data", required=True, help="the folder of the input tables"
        )
        command.add_argument(
            "--output", help="a new Parquet folder; without it, rows are shown"
        )
        command.set_defaults(run=partial(_run_query, query))


def _add_request_options(command: Parser) -> None:
    command.add_argument(
        "--input-path", type=_validate_input_path, help="one object, as s3://BUCKET/KEY"
    )
    command.add_argument(
        "--dispatched", help="the objects requested in this dispatch output"
    )


def _add_model_options(command: Parser) -> None:
    source_group = command.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--generator",
        type=_load_generator,
        metavar="MODULE:FUNCTION",
        help="answers a prompt",
    )
    source_group.add_argument(
        "--replies", help="location of model_replies, to answer from the log"
    )
    command.add_argument(
        "--tasks", type=int, help="tasks that call the generator at once"
    )
    command.add_argument(
        "--threads", type=int, default=1, help="calls under way in each task"
    )
    command.add_argument(
        "--timeout",
        type=float,
        default=LiveModel.timeout_seconds,
        help="seconds for each call",
    )


def _add_summary_options(command: Parser) -> None:
    _add_model_options(command)
    add = command.add_argument
    add(
        "--max-count",
        type=int,
        default=MAX_COUNT,
        help="most uses a keyword may have; 0 for any",
    )
    add(
        "--max-keywords",
        type=int,
        help="keep only this many keywords, the most frequent",
    )
    add(
        "--drop-unrated",
        action="store_true",
        help="don't count unrated reviews as negative",
    )
    add(
        "--split-on-any-space",
        action="store_true",
        help="let line breaks and tabs end a word",
    )
    add(
        "--stop-list",
        nargs=2,
        metavar=("LOCATION", "NAME"),
        help="a list of stop_words to use",
    )


def _add_stream_options(command: Parser) -> None:
    command.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )
    command.add_argument("--max-files", type=int, help="most input files per batch")


def _parse_setting(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _validate_input_path(text: str) -> str:
    if not re.match(f"{paths.SCHEME}[^/]+/.", text):
        raise argparse.ArgumentTypeError(
            f"expected {paths.SCHEME}BUCKET/KEY, not {text!r}"
        )
    return text


def _load_generator(name: str) -> Callable[[str], str]:
    try:
        generate = pkgutil.resolve_name(name)
    except (ImportError, AttributeError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error
    if not callable(generate):
        raise argparse.ArgumentTypeError(f"{name} is not a function")
    return generate


def _read_input(spark: SparkSession, args: Args, option: str) -> DataFrame:
    return tables.repartition_if_needed(
        INPUT_TABLES[option].read(spark, getattr(args, option))
    )


def _stream(spark: SparkSession, args: Args, option: str) -> DataFrame:
    read_options = {"maxFilesPerTrigger": args.max_files} if args.max_files else {}
    return INPUT_TABLES[option].read_stream(
        spark, getattr(args, option), **read_options
    )


def _build_model(spark: SparkSession, args: Args, skip_failures: bool = False) -> Model:
    if args.generator:
        return LiveModel(
            args.generator, args.tasks, args.threads, timeout_seconds=args.timeout
        )
    return RecordedModel(tables.MODEL_REPLIES.read(spark, args.replies), skip_failures)


def _build_summarizer(spark: SparkSession, args: Args) -> summarize.Summarizer:
    stop_words = STOP_WORDS
    if args.stop_list:
        location, name = args.stop_list
        stop_words = tables.STOP_LISTS.read(spark, location).filter(
            col("list_name") == name
        )
    word_rules = WordRules(stop_words, args.split_on_any_space, args.drop_unrated)
    keyword_rules = KeywordRules(word_rules, args.max_count or None, args.max_keywords)
    return summarize.Summarizer(_build_model(spark, args), keyword_rules)


def _log_counts(df: DataFrame, label: str, column: str) -> None:
    """Log the row count for each value of a low-cardinality column."""
    logger.info(
        "%s by %s: %s",
        label,
        column,
        dict(sorted(df.groupBy(column).count().collect())),
    )


def _log_summary_counts(summaries: DataFrame) -> None:
    has_failed = prompts.has_failed("pros") | prompts.has_failed("cons")
    counts = summaries.agg(count("*"), count_if(has_failed)).first()
    logger.info("%d summaries, %d of them with a failed model call", *counts)


def _run_collect(spark: SparkSession, args: Args) -> None:
    runs = _read_input(spark, args, "runs")
    pages = _read_input(spark, args, "pages")
    collection = collect.collect_reviews(runs, pages, args.output)
    logger.info("%d review files", collection.files.count())


def _run_export(spark: SparkSession, args: Args) -> None:
    collect.export_reviews(tables.RAW_REVIEWS.read(spark, args.reviews), args.output)


def _run_dispatch(spark: SparkSession, args: Args) -> None:
    deliveries = dispatch.dispatch_uploads(
        _read_input(spark, args, "notifications"), args.output
    )
    _log_counts(deliveries, "Deliveries", "outcome")


def _run_summarize(spark: SparkSession, args: Args) -> None:
    if args.files:
        uploads = review_files.read_as_uploads(
            spark, args.files, _resolve_bucket(spark, args)
        )
    else:
        uploads = _read_input(spark, args, "uploads")
    if args.dispatched:
        uploads = dispatch.filter_requested_uploads(uploads, args.dispatched)
    summarizer = _build_summarizer(spark, args)
    _log_summary_counts(
        summarize.summarize_files(uploads, summarizer, args.output, args.input_path)
    )


def _resolve_bucket(spark: SparkSession, args: Args) -> str:
    """Return the bucket for ``--files``: ``--bucket``, else the requested one, else "local"."""
    if args.bucket:
        return args.bucket
    if args.input_path:
        return args.input_path.split("/")[2]
    buckets = []
    if args.dispatched:
        requests = dispatch.read_requests(spark, args.dispatched)
        buckets = requests.select(paths.extract_bucket("input_path")).distinct().take(2)
    if len(buckets) > 1:
        raise SystemExit(
            "The requests name several buckets. Say with --bucket which has --files."
        )
    return buckets[0][0] if buckets else "local"


def _run_summarize_stored(spark: SparkSession, args: Args) -> None:
    if args.dispatched:
        requests = dispatch.read_requests(spark, args.dispatched)
    else:
        requests = spark.range(1).select(
            lit(args.input_path), current_timestamp(), "id"
        )
        requests = requests.toDF("input_path", "received_at", "delivery_id")
    _log_summary_counts(
        summarize.summarize_stored(
            requests, _build_summarizer(spark, args), args.output
        )
    )


def _run_consolidate(spark: SparkSession, args: Args) -> None:
    sources = (
        _read_input(spark, args, option)
        for option in ("reviews", "uploads", "runs", "pages")
    )
    logger.info(
        "%d unique reviews",
        consolidate.consolidate_reviews(*sources, args.output).count(),
    )


def _run_backfill(spark: SparkSession, args: Args) -> None:
    reviews = _read_input(spark, args, "reviews")
    _log_summary_counts(
        summarize.summarize_archive(
            reviews, _build_summarizer(spark, args), args.output
        )
    )


def _run_chain(spark: SparkSession, args: Args) -> None:
    runs = _read_input(spark, args, "runs")
    pages = _read_input(spark, args, "pages")
    _log_summary_counts(
        summarize.summarize_pages(
            runs, pages, _build_summarizer(spark, args), args.output
        )
    )


def _run_refresh(spark: SparkSession, args: Args) -> None:
    if args.seed:
        stored_summaries = tables.STORED_SUMMARIES.read(spark, args.seed)
        summary_files.seed_store(summary_files.flatten(stored_summaries), args.output)
    uploads = _read_input(spark, args, "uploads")
    merged_summaries = maintain.refresh_store(
        uploads, _build_summarizer(spark, args), args.output
    )
    _log_counts(merged_summaries, "Summaries", "action")
    _log_summary_counts(merged_summaries)


def _run_repair(spark: SparkSession, args: Args) -> None:
    model = _build_model(spark, args, skip_failures=True)
    retries = maintain.repair_store(spark, model, args.output, args.rescan)
    _log_counts(retries, "Failed lists", "repaired")


def _watch_summaries(spark: SparkSession, args: Args) -> None:
    if args.uploads:
        read_uploads = partial(_read_input, args=args, option="uploads")
        view = LiveSummaries(args.output, read_uploads, _build_summarizer(spark, args))
    else:
        view = StoredFileSummaries(args.output, _build_summarizer(spark, args))
    view.start(
        _stream(spark, args, "notifications"), every=args.every
    ).awaitTermination()
    _log_summary_counts(
        view.read(spark) if args.uploads else view.read(spark).filter("published")
    )


def _watch_view(
    kind: type[LiveView], inputs: Sequence[str], spark: SparkSession, args: Args
) -> None:
    view = kind(args.output)
    streams = [_stream(spark, args, option) for option in inputs]
    view.start(*streams, every=args.every).awaitTermination()
    view.read(spark).show(truncate=60)


def _run_query(query: Query, spark: SparkSession, args: Args) -> None:
    result = query(spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=60)
