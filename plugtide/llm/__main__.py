"""Command-line interface for the corpus operators: ``python -m plugtide.llm JOB DATASET OUTPUT``."""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.llm import bpe, chat, decontamination, katz, pii, quality, simhash, warc
from plugtide.llm.capture_index import build_capture_index
from plugtide.llm.dataset import read_corpus_table
from plugtide.llm.substring_dedup import remove_repeated_windows
from plugtide.llm.suffix_dedup import remove_repeated_passages
from plugtide.session import build_session


def _tokenize(documents: DataFrame) -> DataFrame:
    return bpe.Tokenizer(documents.sparkSession).encode(documents).drop("text")


# Jobs that transform dataset tables into one Parquet table: name -> (description, function, input tables).
_TABLE_JOBS = {
    "filter-quality": (
        "drop short, repetitive and unusual documents",
        quality.drop_low_quality,
        ["documents"],
    ),
    "drop-near-duplicates": (
        "keep one document of each SimHash group",
        simhash.drop_near_duplicates,
        ["documents"],
    ),
    "cut-windows": (
        "cut 13-word windows that an earlier document has",
        remove_repeated_windows,
        ["documents"],
    ),
    "cut-passages": (
        "cut long passages that an earlier document has",
        remove_repeated_passages,
        ["documents"],
    ),
    "decontaminate": (
        "drop what quotes the benchmark",
        decontamination.drop_contaminated,
        ["documents", "benchmark"],
    ),
    "redact": ("replace personal data by marks", pii.redact_documents, ["documents"]),
    "tokenize": (
        "encode texts with the vocabulary in TOKENIZER_DIR",
        _tokenize,
        ["documents"],
    ),
    "format-chats": (
        "format conversations with a loss mask",
        chat.format_conversations,
        ["conversations"],
    ),
}
_OTHER_JOBS = {
    "train-model": "train a Katz trigram model",
    "score": "score documents with a trained model",
    "archive": "write pages to WARC archives with a capture index",
}


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    def read_table(name: str) -> DataFrame:
        return read_corpus_table(spark, args.dataset, name)

    if args.job == "train-model":
        katz.train_model(read_table("documents"), args.output)
    elif args.job == "score":
        katz.score_documents(
            read_table("documents"), katz.load_model(spark, args.model)
        ).write.parquet(args.output)
    elif args.job == "archive":
        warc.write_archives(read_table("pages"), args.output, F.expr(args.fetched_at))
        build_capture_index(
            warc.read_records(spark, args.output), f"{args.output}/index"
        )
    else:
        _, job, input_tables = _TABLE_JOBS[args.job]
        job(*map(read_table, input_tables)).write.parquet(args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        prog="python -m plugtide.llm", description="Corpus jobs on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, help_text in (
        {name: job_spec[0] for name, job_spec in _TABLE_JOBS.items()} | _OTHER_JOBS
    ).items():
        subparser = subparsers.add_parser(name, help=help_text, description=help_text)
        subparser.add_argument(
            "dataset", help="folder with the input tables, such as documents.parquet"
        )
        subparser.add_argument("output", help="new folder for the result")
        subparser.add_argument(
            "--scratch",
            help="folder that all executors share, unless spark.checkpoint.dir names one",
        )
    subparsers.choices["score"].add_argument(
        "--model", required=True, help="the output of train-model"
    )
    subparsers.choices["archive"].add_argument(
        "--fetched-at", default="now()", help="column or SQL for a page's time"
    )
    args = parser.parse_args(argv)
    settings = {"spark.checkpoint.dir": args.scratch} if args.scratch else {}
    _run(build_session(f"plugtide.llm {args.job}", settings=settings), args)


if __name__ == "__main__":
    main()
