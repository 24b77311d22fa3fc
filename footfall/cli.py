"""Command-line interface for running jobs from ``spark-submit`` or a scheduler."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from footfall.models.predictors import Predictor, from_program
from footfall.models.stress import StressModel
from footfall.operators.dictionary import from_pronunciations
from footfall.plans.batch import FILE_FORMATS, TABLE_FORMATS, run_batch
from footfall.plans.maintenance import store_dictionary
from footfall.plans.takeover import import_legacy_tables
from footfall.plans.warehouse import FILE_KEY_FIELDS, IntakeZones, Warehouse
from footfall.session import build_session
from footfall.sources.datasets import SCHEMAS
from footfall.sources.dictionary import read_dictionary
from footfall.sources.formats import SAVE_MODES, parse_column_list, read_rows
from footfall.sources.tables import PARTITION_BY_BATCH, PARTITION_BY_PERIOD
from footfall.streaming.inbox import Inbox
from footfall.streaming.texts import profile_upload_stream


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    options.run(build_session(f"footfall {options.command}"), options)


def _build_dictionary(spark: SparkSession, options: argparse.Namespace) -> None:
    pronunciations = read_rows(spark, options.pronunciations, SCHEMAS["pronunciations"])
    store_dictionary(from_pronunciations(pronunciations), options.dictionary)


def _train(spark: SparkSession, options: argparse.Namespace) -> None:
    StressModel.fit(read_dictionary(spark, options.dictionary)).save(options.model)


def _run_batch(spark: SparkSession, options: argparse.Namespace) -> None:
    run_batch(
        spark,
        options.batch_id,
        source=options.source,
        dictionary=options.dictionary,
        silver=options.silver,
        gold=options.gold,
        input_format=options.input_format,
        output_format=options.output_format,
        save_mode=options.save_mode,
        predictor=_load_predictor(spark, options),
        reader_options=dict(options.reader_option),
        writer_options=dict(options.writer_option),
        layout=options.layout,
        partition_by=options.partition_by,
        silver_table=options.silver_table,
        gold_table=options.gold_table,
        permanent=True,
    )


def _import_stores(spark: SparkSession, options: argparse.Namespace) -> None:
    warehouse = Warehouse.under(spark, options.root, partition_by=options.layout)
    import_legacy_tables(warehouse, options.old_silver, options.old_gold).groupBy(
        "status"
    ).count().show()


def _stream_uploads(spark: SparkSession, options: argparse.Namespace) -> None:
    root = options.root
    predictor = _load_predictor(spark, options)
    intake = IntakeZones.under(spark, root, options.layout)
    table_paths = options.dictionary, f"{root}/silver", f"{root}/gold"
    warehouse = Warehouse.at(
        spark, *table_paths, FILE_KEY_FIELDS, partition_by=options.layout
    )
    inbox = Inbox(spark, options.inbox, f"{root}/progress", options.every)
    profile_upload_stream(inbox, intake, warehouse, predictor).awaitTermination()


def _load_predictor(
    spark: SparkSession, options: argparse.Namespace
) -> Predictor | None:
    if options.predictor:
        return from_program(options.predictor)
    return StressModel.load(spark, options.model).predict if options.model else None


def _parse_key_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Measure the rhythm of texts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable,
        summary: str,
        with_dictionary: bool = True,
        with_predictor: bool = False,
        layout: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        if with_dictionary:
            subparser.add_argument(
                "--dictionary",
                required=True,
                help="location of the word-to-stress table",
            )
        if layout:
            subparser.add_argument(
                "--layout",
                default=layout,
                type=parse_column_list,
                help="partition columns of new tables",
            )
        if with_predictor:
            predictor_group = subparser.add_mutually_exclusive_group()
            predictor_group.add_argument(
                "--model", help="a trained stress model that guesses unknown words"
            )
            predictor_group.add_argument(
                "--predictor",
                help="a program that sounds out unknown words, one per line",
            )
        return subparser

    build_cmd = add_command(
        "build-dictionary",
        _build_dictionary,
        "turn a pronouncing lexicon into a dictionary",
    )
    build_cmd.add_argument(
        "--pronunciations", required=True, help="Parquet with headword and phonemes"
    )

    train_cmd = add_command("train", _train, "learn a stress model from a dictionary")
    train_cmd.add_argument("--model", required=True, help="where to store the model")

    batch_cmd = add_command(
        "run-batch",
        _run_batch,
        "analyze the files of one upload batch",
        with_predictor=True,
        layout=PARTITION_BY_BATCH,
    )
    batch_cmd.add_argument(
        "batch_id", help="the batch, which is also the name of its folder"
    )
    batch_cmd.add_argument(
        "--source", required=True, help="the folder that holds the batch folders"
    )
    batch_cmd.add_argument(
        "--silver", required=True, help="location of clean texts and stress strings"
    )
    batch_cmd.add_argument("--gold", required=True, help="location of the profiles")
    batch_cmd.add_argument(
        "--input-format",
        default="text",
        type=str.lower,
        choices=FILE_FORMATS + TABLE_FORMATS,
    )
    batch_cmd.add_argument(
        "--output-format", default="parquet", help="the format of gold"
    )
    batch_cmd.add_argument(
        "--save-mode", default="append", type=str.lower, choices=SAVE_MODES
    )
    for flag in ("--reader-option", "--writer-option"):
        batch_cmd.add_argument(
            flag,
            action="append",
            default=[],
            type=_parse_key_value,
            metavar="NAME=VALUE",
        )
    batch_cmd.add_argument(
        "--partition-by",
        default=(),
        help="partition columns of gold, such as batch_month,title",
    )
    for zone in ("silver", "gold"):
        batch_cmd.add_argument(
            f"--{zone}-table",
            help=f"publish {zone} under this name in the session's catalog",
        )

    import_cmd = add_command(
        "import",
        _import_stores,
        "take over flat silver and keyless gold",
        False,
        layout=PARTITION_BY_PERIOD,
    )
    import_cmd.add_argument(
        "--old-silver", required=True, help="Parquet with filename, text and stress"
    )
    import_cmd.add_argument(
        "--old-gold",
        required=True,
        help="Parquet with title and the rates 11, 100, 001, 10 and 01",
    )
    import_cmd.add_argument(
        "--root", required=True, help="the folder that holds silver and gold"
    )

    stream_cmd = add_command(
        "follow-uploads",
        _stream_uploads,
        "take new uploads to gold",
        with_predictor=True,
        layout=PARTITION_BY_PERIOD,
    )
    stream_cmd.add_argument(
        "--inbox",
        required=True,
        help="the folder in which Parquet files of uploads arrive",
    )
    stream_cmd.add_argument(
        "--root", required=True, help="the folder for all zones and the saved progress"
    )
    stream_cmd.add_argument(
        "--every", help="keep watching at this interval, such as '1 minute'"
    )
    return parser
