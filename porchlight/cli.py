"""Command-line interface for the main jobs: ``python -m porchlight <job> --data DIR ...``."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from porchlight.cache.refresh import refresh_answers
from porchlight.columns import ACTIVE, CUTOFF, FEED, VERSION_COLUMNS
from porchlight.jobs.answers import PAID_CALLS_PER_BATCH, AnswerBook
from porchlight.jobs.collection import TextCollection
from porchlight.jobs.relocation import relocate_table
from porchlight.jobs.table_sizes import measure_tables
from porchlight.jobs.tagging import tag_listings
from porchlight.models.answerers import (
    OFFLINE_MODEL,
    ChatModel,
    HostedChatClient,
    Model,
)
from porchlight.models.encoders import OFFLINE_ENCODER, Encoder, SentenceEncoder
from porchlight.operators.history import lookup_feed_versions
from porchlight.operators.snapshot import SnapshotRule
from porchlight.plans import (
    answers,
    caching,
    history,
    inventory,
    learning,
    objects,
    search,
    tables,
    tagging,
    texts,
)
from porchlight.session import build_session
from porchlight.sources.inputs import load_flags, load_history, load_table
from porchlight.sources.sql import register_views, run_query
from porchlight.sources.tables import Table
from porchlight.streaming.arrivals import read_file_stream
from porchlight.streaming.listings import CurrentListings, TaggedListings, VersionIngest
from porchlight.streaming.requests import DailyHitRate, RequestServing
from porchlight.streaming.storage import DirectorySizes, VectorUpserts
from porchlight.vectors.neighbors import DEFAULT_TOP_K
from porchlight.vectors.options import APPROXIMATE, EXACT

PLANS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: plan
    for module in (
        answers,
        caching,
        history,
        inventory,
        learning,
        objects,
        search,
        tables,
        tagging,
        texts,
    )
    for name, plan in inspect.getmembers(module, inspect.isfunction)
    if plan.__module__ == module.__name__ and not name.startswith("_")
}
STREAMED_TABLES = {
    "ingest": "listing_versions",
    "current": "listing_versions",
    "tags": "listing_versions",
    "cache": "flag_requests",
    "hit-rate": "flag_requests",
    "vectors": "listing_vectors",
    "sizes": "lake_objects",
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and show the first rows of its result."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    result = args.job(build_session(), args)
    if result is not None:
        result.show(args.show, truncate=80)


def _tag(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    run = tag_listings(
        load_history(spark, args.data),
        load_flags(spark, args.data, enabled_only=not args.all_flags),
        Table(args.table, args.location, (FEED,), format=args.format),
        args.cache,
        rule=_rule(args),
        encoder=_encoder(args),
        model=_model(spark, args, args.cache),
        options=APPROXIMATE if args.approximate else EXACT,
        keep_other_feeds=args.keep_other_feeds,
    )
    return run.statistics


def _index(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    collection = TextCollection(spark, args.collection, _encoder(args))
    update = collection.sync if args.sync else collection.index
    update(load_history(spark, args.data), _rule(args))
    return collection.entries().drop("embedding")


def _search(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    queries = spark.createDataFrame(
        [(text,) for text in args.text], "query_text string"
    )
    results = TextCollection(spark, args.collection, _encoder(args)).search(
        queries, args.count
    )
    return results.orderBy("query_text", "result_rank")


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return lookup_feed_versions(
        load_history(spark, args.data), args.feed, args.id
    ).select(*VERSION_COLUMNS)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    register_views(spark, args.data, args.view)
    return run_query(spark, args.statement, args.output, dict(args.bind))


def _sizes(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return measure_tables(spark, args.table).orderBy(
        "database_name", "table_name", "size_rank"
    )


def _relocate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return measure_tables(
        spark, [relocate_table(spark, args.source, args.table, args.location).name]
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    # Use a separate AnswerBook per model so that the old model's cached responses are not reused.
    model = _model(spark, args, f"{args.cache}/refresh/{args.chat_model}")
    return (
        refresh_answers(spark, model, args.cache, args.decisions)
        .groupBy("flag", "status")
        .count()
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    get_flags = partial(load_flags, spark, args.data)
    get_table = partial(load_table, spark, args.data)
    model = _model(spark, args, args.location)
    create_job = {
        "ingest": lambda: VersionIngest(spark, args.location),
        "current": lambda: CurrentListings(spark, args.location),
        "tags": lambda: TaggedListings(
            spark, args.location, get_flags(enabled_only=True), model
        ),
        "cache": lambda: RequestServing(spark, args.location, get_flags(), model),
        "hit-rate": lambda: DailyHitRate(
            spark, args.location, get_table("cache_entries"), get_flags()
        ),
        "vectors": lambda: VectorUpserts(spark, args.location),
        "sizes": lambda: DirectorySizes(spark, args.location, get_table("lake_tables")),
    }[args.name]
    input_stream = read_file_stream(spark, args.arrivals, STREAMED_TABLES[args.name])
    create_job().start(input_stream, args.interval).awaitTermination()


def _plan(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    result = PLANS[args.name](spark, args.data)
    if not args.output:
        return result
    result.write.parquet(args.output)
    return spark.read.parquet(args.output)


def _rule(args: argparse.Namespace) -> SnapshotRule:
    return SnapshotRule(args.feed, args.cutoff, args.status)


def _encoder(args: argparse.Namespace) -> Encoder:
    return (
        SentenceEncoder(args.sentence_model) if args.sentence_model else OFFLINE_ENCODER
    )


def _model(spark: SparkSession, args: argparse.Namespace, base_dir: str) -> Model:
    if not args.chat_model:
        return OFFLINE_MODEL
    hosted_model = ChatModel(
        partial(HostedChatClient, args.chat_model), args.max_concurrent_calls
    )
    return AnswerBook(spark, f"{base_dir}/replies", hosted_model, PAID_CALLS_PER_BATCH)


def _build_parser() -> argparse.ArgumentParser:
    data_opts = argparse.ArgumentParser(add_help=False)
    data_opts.add_argument(
        "--data", required=True, help="folder with the input tables as <name>.parquet"
    )
    filter_opts = argparse.ArgumentParser(add_help=False)
    filter_opts.add_argument("--feed", help="only this feed (default: all)")
    filter_opts.add_argument(
        "--cutoff",
        type=datetime.fromisoformat,
        default=CUTOFF,
        help="ignore listings unchanged since",
    )
    filter_opts.add_argument(
        "--status", default=ACTIVE, help="status of a current listing"
    )
    encoder_opts = argparse.ArgumentParser(add_help=False)
    encoder_opts.add_argument(
        "--sentence-model", help="pretrained sentence model (default: word counts)"
    )
    model_opts = argparse.ArgumentParser(add_help=False)
    model_opts.add_argument(
        "--chat-model", help="hosted chat model (default: keyword rules)"
    )
    model_opts.add_argument(
        "--max-concurrent-calls",
        type=int,
        default=8,
        help="limit on calls to the chat model",
    )

    parser = argparse.ArgumentParser(prog="porchlight")
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str, job: Callable, description: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=description, description=description, parents=parents
        )
        subparser.add_argument(
            "--show", type=int, default=20, help="result rows to print"
        )
        subparser.set_defaults(job=job)
        return subparser

    tag_cmd = add_job(
        "tag",
        _tag,
        "tag current listings through the semantic cache",
        data_opts,
        filter_opts,
        encoder_opts,
        model_opts,
    )
    tag_cmd.add_argument("--cache", required=True, help="folder of the semantic cache")
    tag_cmd.add_argument(
        "--table", required=True, help="catalog name of the tagged table"
    )
    tag_cmd.add_argument("--location", required=True, help="folder of the tagged table")
    tag_cmd.add_argument("--format", default="parquet", help="table format")
    tag_cmd.add_argument(
        "--keep-other-feeds",
        action="store_true",
        help="replace only the tagged feeds' partitions",
    )
    tag_cmd.add_argument(
        "--all-flags",
        action="store_true",
        help="include the flags that are not enabled",
    )
    tag_cmd.add_argument(
        "--approximate",
        action="store_true",
        help="accept a few extra model calls for speed",
    )

    index_cmd = add_job(
        "index",
        _index,
        "add current listings to a search collection",
        data_opts,
        filter_opts,
        encoder_opts,
    )
    index_cmd.add_argument(
        "--collection", required=True, help="folder of the collection"
    )
    index_cmd.add_argument(
        "--sync",
        action="store_true",
        help="also remove the listings that are not current",
    )

    search_cmd = add_job(
        "search",
        _search,
        "find the listings closest to free-text searches",
        encoder_opts,
    )
    search_cmd.add_argument(
        "--collection", required=True, help="folder of the collection"
    )
    search_cmd.add_argument(
        "--count", type=int, default=DEFAULT_TOP_K, help="results per search"
    )
    search_cmd.add_argument("text", nargs="+")

    lookup_cmd = add_job(
        "lookup", _lookup, "show every version of some listings of a feed", data_opts
    )
    lookup_cmd.add_argument(
        "--feed", required=True, help="the feed that assigned the ids"
    )
    lookup_cmd.add_argument("id", nargs="+")

    sql_cmd = add_job("sql", _sql, "run a SQL query and keep its result", data_opts)
    sql_cmd.add_argument(
        "--view",
        action="append",
        default=[],
        help="input table to make readable by name",
    )
    sql_cmd.add_argument(
        "--bind",
        action="append",
        default=[],
        nargs=2,
        metavar=("NAME", "VALUE"),
        help="value of :NAME",
    )
    sql_cmd.add_argument("--output", required=True, help="folder for the result")
    sql_cmd.add_argument("statement")

    sizes_cmd = add_job(
        "sizes", _sizes, "count files and bytes in the directories of catalog tables"
    )
    sizes_cmd.add_argument("table", nargs="+")

    relocate_cmd = add_job(
        "relocate",
        _relocate,
        "copy a Parquet table to a new location and register it there",
    )
    relocate_cmd.add_argument("--table", required=True, help="catalog name of the copy")
    relocate_cmd.add_argument("--location", required=True, help="folder of the copy")
    relocate_cmd.add_argument("source", help="catalog name of the table to copy")

    refresh_cmd = add_job(
        "refresh",
        _refresh,
        "ask a cache's questions again and correct what it served",
        model_opts,
    )
    refresh_cmd.add_argument(
        "--cache", required=True, help="folder of the semantic cache"
    )
    refresh_cmd.add_argument(
        "--decisions", required=True, help="folder of the decisions served from it"
    )

    stream_cmd = add_job(
        "stream",
        _stream,
        "apply arriving files to a streaming job's tables",
        data_opts,
        model_opts,
    )
    stream_cmd.add_argument(
        "--arrivals", required=True, help="folder in which Parquet files arrive"
    )
    stream_cmd.add_argument(
        "--location", required=True, help="folder of the job's tables and progress"
    )
    stream_cmd.add_argument(
        "--interval",
        help="keep running with this pause, such as '1 minute' (default: catch up)",
    )
    stream_cmd.add_argument("name", choices=STREAMED_TABLES)

    plan_cmd = add_job("plan", _plan, "run one of the ready-made plans", data_opts)
    plan_cmd.add_argument("--output", help="new folder for the result as Parquet")
    plan_cmd.add_argument(
        "name", choices=sorted(PLANS), metavar="name", help="one of the plans below"
    )
    plan_cmd.formatter_class = argparse.RawDescriptionHelpFormatter
    plan_cmd.epilog = "\n".join(
        f"{name:28}{inspect.getdoc(PLANS[name]).splitlines()[0]}"
        for name in sorted(PLANS)
    )
    return parser
