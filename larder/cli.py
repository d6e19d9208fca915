"""Turn raw product reviews and product metadata into serving tables, reports and models."""

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from larder import storage
from larder.functions.naming import REVIEW_FOLDER, SHARD_PATTERN
from larder.operators.encoders import PlaceholderEncoder, TextEncoder, WordVectorEncoder
from larder.operators.sentence_models import pretrained_encoder
from larder.plans.cleaning import materialize_cleaned_pairs
from larder.plans.end_to_end import run_etl
from larder.plans.extract import (
    quarantine_unnumbered_files,
    read_merged_shard_files,
    run_file_extract,
)
from larder.plans.ingest import raw_zone_path, run_ingest
from larder.plans.load import ServingTable, run_load, serving_tables
from larder.plans.parse import parse_product_records
from larder.plans.preview import PREVIEW_ROWS, preview, whole_rows
from larder.plans.publish import publish_serving_tables
from larder.plans.rebuild import run_rebuild
from larder.plans.refresh import run_refresh
from larder.plans.split import SHARD_SIZE, run_split
from larder.plans.transform import cleaned_categories, run_transform
from larder.session import build_session, object_store_settings
from larder.shards import Shards
from larder.sinks.database import Database
from larder.sources.files import read_folder, read_lines
from larder.streaming.scheduled import DEFAULT_INTERVAL, ScheduledLoad
from larder.streaming.shard_files import ShardFileScheduler

Query = Callable[[SparkSession, str], DataFrame]
Options = argparse.Namespace

QUERY_PACKAGES = ("analytics", "ml", "plans", "quality", "streaming")

_PATH_ARGUMENT_HELP = {
    "dump": "review JSON lines: a file, folder or glob, plain or gzip",
    "metadata": "product JSON lines: a file, folder or glob, plain or gzip",
    "landing": f"the folder in whose {REVIEW_FOLDER} the shard files are delivered",
    "folder": "the folder in which the jobs keep their tables and reports",
    "url": "the JDBC URL of the database",
    "name": "one of the names that `queries` lists",
    "tables": "a folder of source tables, such as reviews.parquet and products.parquet",
}


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    if options.command is None:
        for name, query in sorted(find_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    settings = (
        object_store_settings(options.object_store) if options.object_store else {}
    )
    settings.update(setting.split("=", 1) for setting in options.conf)
    options.command(build_session(master=options.master, settings=settings), options)


def find_queries() -> dict[str, Query]:
    """Every public function of the `QUERY_PACKAGES` that starts from `(spark, data_dir)`."""
    modules = (
        importlib.import_module(f"{__package__}.{package}.{entry.name}")
        for package in QUERY_PACKAGES
        for entry in pkgutil.iter_modules(
            [os.path.join(os.path.dirname(__file__), package)]
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def split(spark: SparkSession, options: Options) -> None:
    """Cut a review dump into numbered shard files."""
    run_split(read_lines(spark, options.dump), options.landing, options.shard_size)


def ingest(spark: SparkSession, options: Options) -> None:
    """Copy the delivered archives into the raw area."""
    run_ingest(
        read_folder(spark, options.landing), options.folder, options.subfolder
    ).show()


def extract(spark: SparkSession, options: Options) -> None:
    """Merge the review files of the raw area with the product metadata."""
    files = read_folder(spark, raw_zone_path(options.folder))
    run_file_extract(
        files, read_lines(spark, options.metadata), options.folder, options.pattern
    )


def transform(spark: SparkSession, options: Options) -> None:
    """Clean, scale and encode the merged shards."""
    _require_path_exists(spark, f"{options.folder}/merged_files", made_by="extract")
    quarantine_unnumbered_files(spark, options.folder, options.pattern)
    merged = read_merged_shard_files(spark, options.folder, options.pattern)
    shards = _shards(options)
    categories = _resolve_categories(spark, options)
    pairs = materialize_cleaned_pairs(shards.of(merged))
    run_transform(
        pairs, options.folder, shards, options.scope, categories=categories
    ).show()


def load(spark: SparkSession, options: Options) -> None:
    """Embed the new and changed cleaned shards and add them to the serving tables."""
    _require_path_exists(spark, f"{options.folder}/cleaned", made_by="transform")
    shards = _shards(options)
    categories = cleaned_categories(spark, options.folder)
    for table in run_load(
        spark, options.folder, _create_encoder(spark, options), shards, categories
    ):
        print(table.spec.name)
        shards.of(table.shard_totals()).show()


def rebuild(spark: SparkSession, options: Options) -> None:
    """Recreate the serving tables from all cleaned shards, as for another model."""
    _require_path_exists(spark, f"{options.folder}/cleaned", made_by="transform")
    categories = cleaned_categories(spark, options.folder)
    database = _create_database(spark, options)
    tables = run_rebuild(
        spark, options.folder, _create_encoder(spark, options), categories, database
    )
    whole_rows(tables).show(truncate=False, vertical=True)


def refresh(spark: SparkSession, options: Options) -> None:
    """Embed anew the served products whose title a later crawl has changed."""
    _require_path_exists(spark, f"{options.folder}/serving", made_by="load")
    run_refresh(
        read_lines(spark, options.metadata),
        options.folder,
        _create_encoder(spark, options),
    )


def schedule(spark: SparkSession, options: Options) -> None:
    """Keep transforming and loading the shard files that appear in the raw area."""
    job = ScheduledLoad(
        parse_product_records(read_lines(spark, options.metadata), options.folder),
        _create_encoder(spark, options),
        options.folder,
        _create_database(spark, options),
        categories=_resolve_categories(spark, options),
    )
    landing = options.landing or raw_zone_path(options.folder)
    storage.make_folder(spark, raw_zone_path(options.folder))
    files = ShardFileScheduler(job, landing, options.pattern, options.first_shard)
    if options.once:
        files.run_once()
    else:
        files.start(options.interval).awaitTermination()


def etl(spark: SparkSession, options: Options) -> None:
    """Do everything from the raw lines to the serving tables."""
    lines = read_lines(spark, options.dump), read_lines(spark, options.metadata)
    encoder = _create_encoder(spark, options)
    categories = _resolve_categories(spark, options)
    run_etl(*lines, encoder, options.folder, options.shard_size, categories)


def publish(spark: SparkSession, options: Options) -> None:
    """Copy the serving tables to a relational database."""
    publish_serving_tables(
        _get_serving_tables(spark, options),
        Database(spark, options.url),
        _shards(options),
    )


def show(spark: SparkSession, options: Options) -> None:
    """Print the columns and the first rows of the serving tables."""
    tables = _get_serving_tables(spark, options)
    for table in tables:
        print(table.spec.name)
        table.read().printSchema()
    shown = preview(((table.spec, table.rows.read()) for table in tables), options.rows)
    shown.show(len(tables) * options.rows, truncate=60)
    if options.whole_row:
        whole_rows(tables).show(truncate=False, vertical=True)


def query(spark: SparkSession, options: Options) -> None:
    """Run one job, audit, report or model on a folder of source tables."""
    queries = find_queries()
    if options.name not in queries:
        raise SystemExit(
            f"no query is named {options.name}; `larder queries` lists them"
        )
    result = queries[options.name](spark, options.tables)
    if options.output is None:
        result.show()
    else:
        result.write.parquet(options.output)


def _require_path_exists(spark: SparkSession, location: str, made_by: str) -> None:
    if not storage.exists(spark, location):
        raise SystemExit(f"{location} does not exist; run `larder {made_by}` first")


def _get_serving_tables(spark: SparkSession, options: Options) -> list[ServingTable]:
    _require_path_exists(spark, f"{options.folder}/serving", made_by="load")
    return serving_tables(
        spark, options.folder, cleaned_categories(spark, options.folder)
    )


def _resolve_categories(spark: SparkSession, options: Options) -> Sequence[str]:
    return options.categories or cleaned_categories(spark, options.folder)


def _create_database(spark: SparkSession, options: Options) -> Database | None:
    return Database(spark, options.publish_to) if options.publish_to else None


def _shards(options: Options) -> Shards:
    return Shards(options.first_shard, options.last_shard)


def _create_encoder(spark: SparkSession, options: Options) -> TextEncoder:
    if options.word_vectors:
        return WordVectorEncoder(spark.read.parquet(options.word_vectors))
    if options.sentence_model:
        return pretrained_encoder(options.sentence_model)
    return PlaceholderEncoder()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="larder", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    parser.add_argument(
        "--object-store", metavar="URL", help="endpoint that serves s3a:// paths"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Callable, *places: str, groups: Sequence[Callable] = ()):
        subparser = commands.add_parser(command.__name__, help=command.__doc__)
        subparser.set_defaults(command=command)
        for place in places:
            subparser.add_argument(place, help=_PATH_ARGUMENT_HELP[place])
        for add_options in groups:
            add_options(subparser)
        return subparser

    add(split, "dump", "landing", groups=[_size_option])
    add(ingest, "landing", "folder").add_argument(
        "--subfolder",
        default=REVIEW_FOLDER,
        help="the part of the landing folder to copy",
    )
    add(extract, "metadata", "folder", groups=[_pattern_option])
    transformed = [_shard_options, _pattern_option, _category_option]
    add(transform, "folder", groups=transformed).add_argument(
        "--scope",
        choices=["shard", "global"],
        default="shard",
        help="what the scaler is fitted on",
    )
    add(load, "folder", groups=[_shard_options, _encoder_options])
    add(rebuild, "folder", groups=[_encoder_options, _database_option])
    add(refresh, "metadata", "folder", groups=[_encoder_options])
    scheduled = [_schedule_options, _pattern_option, _category_option, _database_option]
    add(schedule, "metadata", "folder", groups=[*scheduled, _encoder_options])
    all_at_once = [_size_option, _category_option, _encoder_options]
    add(etl, "dump", "metadata", "folder", groups=all_at_once)
    add(publish, "folder", "url", groups=[_shard_options])
    add(show, "folder", groups=[_preview_options])
    add(query, "name", "tables").add_argument(
        "--output", help="new Parquet folder for the result"
    )
    commands.add_parser("queries", help="List what `query` can run.").set_defaults(
        command=None
    )
    return parser


def _size_option(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--shard-size", type=int, default=SHARD_SIZE, help="lines per shard"
    )


def _shard_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--first-shard", type=int, help="leave out the shards before this one"
    )
    parser.add_argument(
        "--last-shard", type=int, help="leave out the shards after this one"
    )


def _pattern_option(parser: argparse.ArgumentParser) -> None:
    about = "regular expression for the names of shard files, whose only group is the number"
    parser.add_argument("--pattern", default=SHARD_PATTERN, help=about)


def _category_option(parser: argparse.ArgumentParser) -> None:
    about = "those that get a feature column, such as pet_supplies; by default as in earlier runs"
    parser.add_argument("--categories", nargs="+", metavar="NAME", help=about)


def _database_option(parser: argparse.ArgumentParser) -> None:
    about = "JDBC URL of a database that gets the rows too"
    parser.add_argument("--publish-to", metavar="URL", help=about)


def _preview_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--rows", type=int, default=PREVIEW_ROWS)
    parser.add_argument(
        "--whole-row", action="store_true", help="add one row with its vector"
    )


def _schedule_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--landing", metavar="FOLDER", help="watch this instead of the raw area"
    )
    parser.add_argument(
        "--first-shard", type=int, help="start here instead of at the cursor"
    )
    timing = parser.add_mutually_exclusive_group()
    timing.add_argument(
        "--interval", default=DEFAULT_INTERVAL, help="time between two runs"
    )
    timing.add_argument(
        "--once", action="store_true", help="stop when no shard is left"
    )


def _encoder_options(parser: argparse.ArgumentParser) -> None:
    model = parser.add_mutually_exclusive_group(required=True)
    model.add_argument(
        "--word-vectors", metavar="TABLE", help="Parquet table (word, embedding)"
    )
    model.add_argument(
        "--sentence-model", metavar="FOLDER", help="a pretrained sentence model"
    )
    model.add_argument(
        "--placeholder-vectors", action="store_true", help="try without a model"
    )
