"""Command-line interface. Options configure the job; cluster settings come from `spark-submit`."""

import argparse
import inspect
import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reviewloom import schemas, settings
from reviewloom.plans import merge_deliveries, prepare_training
from reviewloom.plans.audit_deliveries import audit_folders
from reviewloom.plans.batch_training import EpochConfig, write_training_batches
from reviewloom.plans.build_dataset import build_dataset_from_files
from reviewloom.plans.preview import explore_preview
from reviewloom.queries.catalog import QUERIES
from reviewloom.sources.filesystem import FileSystem, join_path
from reviewloom.streaming import files, trends
from reviewloom.streaming.reviews import upsert_review_stream
from reviewloom.streaming.training import route_training_text
from reviewloom.warehouse import Warehouse
from reviewloom.wording import templates_from_table

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

_SHOWN_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    arguments = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("reviewloom").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"reviewloom {arguments.command}"
    ).getOrCreate()
    start = time.monotonic()
    arguments.run(spark, arguments)
    log.info(
        "Finished %s in %.0f seconds.", arguments.command, time.monotonic() - start
    )


def _run_build_dataset(spark: SparkSession, arguments: Arguments) -> None:
    """Build train, val and test pairs, a preview and reports from raw JSONL files."""
    dataset_settings = replace(
        _load_dataset_settings(spark, arguments),
        min_words=arguments.min_words,
        min_reviews=arguments.min_reviews,
        max_reviews=arguments.max_reviews,
        seed=arguments.seed,
    )
    folders = (arguments.reviews, arguments.listings, arguments.output)
    build_dataset_from_files(spark, *folders, dataset_settings, resume=arguments.resume)


def _run_prepare_training(spark: SparkSession, arguments: Arguments) -> None:
    """Validate a built dataset, write its training text and export the fine-tuning set."""
    texts = prepare_training.prepare_training_text(
        spark, arguments.dataset, arguments.output
    ).texts
    prepare_training.export_training_set(texts, arguments.output, arguments.rows)
    if arguments.tokenizer is not None:
        prepare_training.report_token_counts(
            texts, arguments.output, arguments.tokenizer
        )


def _run_batch_training(spark: SparkSession, arguments: Arguments) -> None:
    """Write the whole train split as one epoch of shuffled, tokenized and padded batches."""
    pairs = prepare_training.read_completed_dataset(spark, arguments.dataset)
    epoch_config = EpochConfig(batch_size=arguments.batch_size, seed=arguments.seed)
    write_training_batches(pairs, arguments.output, arguments.tokenizer, epoch_config)


def _run_explore_preview(spark: SparkSession, arguments: Arguments) -> None:
    """Show the shape, first record and label counts of a preview file."""
    _show(explore_preview(spark, arguments.file).labels.orderBy("measure", "label"))


def _run_audit_files(spark: SparkSession, arguments: Arguments) -> None:
    """Count and quarantine invalid lines in the input files."""
    folders = {"reviews": arguments.reviews, "meta": arguments.listings}
    audit_folders(
        spark, {name: path for name, path in folders.items() if path}, arguments.output
    )


def _run_query(spark: SparkSession, arguments: Arguments) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    _show_or_save(QUERIES[arguments.name](spark, arguments.data), arguments.save)


def _run_merge_listings(spark: SparkSession, arguments: Arguments) -> None:
    """Upsert listing files into a warehouse."""
    warehouse = _open_warehouse(spark, arguments)
    merge_deliveries.merge_listing_files(warehouse.listings, arguments.files)
    warehouse.catch_up()


def _run_merge_reviews(spark: SparkSession, arguments: Arguments) -> None:
    """Merge review files into a warehouse, and update its products, quotes and pairs."""
    warehouse = _open_warehouse(spark, arguments)
    merge_deliveries.merge_review_files(warehouse.reviews, arguments.files)
    warehouse.catch_up()


def _run_read(spark: SparkSession, arguments: Arguments) -> None:
    """Show or save the current rows of a warehouse table."""
    _show_or_save(
        _open_existing_warehouse(spark, arguments).read(arguments.table), arguments.save
    )


def _run_compact(spark: SparkSession, arguments: Arguments) -> None:
    """Compact a warehouse's tables, and list the folders that can then be deleted."""
    for folder in _open_existing_warehouse(spark, arguments).compact():
        print(folder)


def _run_stream_reviews(spark: SparkSession, arguments: Arguments) -> None:
    """Stream review files from a landing folder into a warehouse."""
    warehouse = _open_warehouse(spark, arguments)
    checkpoint_path = partial(join_path, arguments.checkpoint)
    stream = files.watch_review_files(
        spark, arguments.reviews, arguments.files_per_batch
    )
    writers = [
        files.append_to_table(
            stream, warehouse.raw_reviews_path, checkpoint_path("raw")
        ),
        upsert_review_stream(
            stream, warehouse.reviews, checkpoint_path("clean"), warehouse.derived
        ),
        trends.track_daily_tags(stream, warehouse.daily_tags, checkpoint_path("tags")),
        trends.watch_negative_spikes(
            stream, warehouse.spikes, checkpoint_path("spikes")
        ),
    ]
    _run_streams(spark, writers, arguments.every)


def _run_stream_training(spark: SparkSession, arguments: Arguments) -> None:
    """Stream pairs from the split folders and convert them to training text."""
    stream = files.watch_split_folders(
        spark, arguments.dataset, arguments.files_per_batch
    )
    accepted_path, rejected_path = (
        join_path(arguments.output, name) for name in ("kept", "rejected")
    )
    writers = route_training_text(
        stream, accepted_path, rejected_path, arguments.checkpoint
    )
    _run_streams(spark, writers, arguments.every)


def _open_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    return Warehouse(
        spark, arguments.warehouse, _load_dataset_settings(spark, arguments)
    )


def _open_existing_warehouse(spark: SparkSession, arguments: Arguments) -> Warehouse:
    if not FileSystem(spark).exists(arguments.warehouse):
        raise FileNotFoundError(f"There is no warehouse at {arguments.warehouse}.")
    return Warehouse(spark, arguments.warehouse)


def _load_dataset_settings(
    spark: SparkSession, arguments: Arguments
) -> settings.DatasetSettings:
    dataset_settings = settings.DatasetSettings(
        capitalized_slots=arguments.capitalized_slots
    )
    if arguments.templates is None:
        return dataset_settings
    templates_df = spark.read.schema(schemas.TEMPLATE).parquet(arguments.templates)
    return replace(dataset_settings, templates=templates_from_table(templates_df))


def _run_streams(
    spark: SparkSession,
    writers: Sequence[DataStreamWriter],
    trigger_interval: str | None,
) -> None:
    if trigger_interval is None:
        files.drain(*writers)
        return
    for writer in writers:
        writer.trigger(processingTime=trigger_interval).start()
    spark.streams.awaitAnyTermination()


def _show_or_save(df: DataFrame, output_path: str | None) -> None:
    if output_path is None:
        _show(df)
    else:
        df.write.parquet(output_path)


def _show(df: DataFrame) -> None:
    df.show(_SHOWN_ROWS, truncate=60)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("reviewloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *shared_options: Callable
    ) -> Callable[..., argparse.Action]:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for add_options in shared_options:
            add_options(subparser.add_argument)
        return subparser.add_argument

    def add_template_options(add: Callable) -> None:
        add(
            "--templates", help="Parquet table of wordings (default: the built-in ones)"
        )
        add(
            "--capitalized-slots",
            action="store_true",
            help="let {Skin} print {skin} capitalized",
        )

    def add_warehouse_option(add: Callable) -> None:
        add("--warehouse", required=True, help="folder of the stored tables")

    def add_input_options(add: Callable) -> None:
        add("--reviews", required=True, help="folder of part_*.jsonl review files")
        add("--listings", help="folder of part_*.jsonl listing files")

    def add_output_option(add: Callable) -> None:
        add("--output", required=True, help="folder to write to")

    def add_dataset_option(add: Callable) -> None:
        add("--dataset", required=True, help="folder that holds train, val and test")

    def add_save_option(add: Callable) -> None:
        add(
            "--save",
            help="new Parquet folder for the rows (default: show the first ones)",
        )

    def add_streaming_options(add: Callable) -> None:
        add(
            "--checkpoint",
            required=True,
            help="shared folder for the stream's progress",
        )
        add(
            "--files-per-batch",
            type=int,
            help="most files in one batch (default: all new ones)",
        )
        add(
            "--every",
            help="keep running at this interval, such as '5 minutes' (default: once)",
        )

    add = add_command(
        "build-dataset",
        _run_build_dataset,
        add_input_options,
        add_output_option,
        add_template_options,
    )
    add(
        "--min-words",
        type=int,
        default=settings.MIN_WORDS,
        help="per review (%(default)s)",
    )
    add(
        "--min-reviews",
        type=int,
        default=settings.MIN_REVIEWS,
        help="per product (%(default)s)",
    )
    add(
        "--max-reviews",
        type=int,
        help="cap on raw reviews for a trial run (default: none)",
    )
    add(
        "--seed",
        type=int,
        default=settings.SPLIT_SEED,
        help="of the split (%(default)s)",
    )
    add(
        "--resume",
        action="store_true",
        help="finish a stopped run without rescanning its input",
    )

    add = add_command(
        "prepare-training", _run_prepare_training, add_dataset_option, add_output_option
    )
    add(
        "--rows",
        type=int,
        default=settings.TRAINING_ROWS,
        help="to export (%(default)s)",
    )
    add(
        "--tokenizer",
        help="the model's tokenizer.json, to report texts over the token limit",
    )

    add = add_command(
        "batch-training", _run_batch_training, add_dataset_option, add_output_option
    )
    add(
        "--tokenizer",
        help="the model's tokenizer.json (default: a general one in TOKENIZER_DIR)",
    )
    add(
        "--batch-size",
        type=int,
        default=EpochConfig.batch_size,
        help="in texts (%(default)s)",
    )
    add(
        "--seed",
        type=int,
        default=EpochConfig.seed,
        help="of the shuffle (%(default)s)",
    )

    add = add_command("explore-preview", _run_explore_preview)
    add("file", help="a sample_preview.jsonl")

    add_command("audit-files", _run_audit_files, add_input_options, add_output_option)

    add = add_command("query", _run_query, add_save_option)
    add("name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s")
    add("--data", required=True, help="folder of Parquet tables")

    for name, handler in (
        ("merge-listings", _run_merge_listings),
        ("merge-reviews", _run_merge_reviews),
    ):
        add = add_command(name, handler, add_warehouse_option, add_template_options)
        add("files", nargs="+", help="files or folders to merge as one batch")

    add = add_command("read", _run_read, add_warehouse_option, add_save_option)
    add("table", choices=Warehouse.TABLES)

    add_command("compact", _run_compact, add_warehouse_option)

    add = add_command(
        "stream-reviews",
        _run_stream_reviews,
        add_warehouse_option,
        add_template_options,
        add_streaming_options,
    )
    add(
        "--reviews",
        required=True,
        help="folder in which part_*.jsonl review files land",
    )

    add_command(
        "stream-training",
        _run_stream_training,
        add_dataset_option,
        add_output_option,
        add_streaming_options,
    )
    return parser
