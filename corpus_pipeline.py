"""Convert raw documents to token ids: filter, deduplicate, decontaminate, redact and tokenize.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the dataset directory, and all but the
last preserve the schema of ``docs``. ``run`` materializes each result as Parquet before the next stage
reads it, so losing an executor only reruns tasks of the current stage. Empty input yields empty output.

    python corpus_pipeline.py DATASET OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plugtide.llm import bpe, decontamination, pii, quality, simhash
from plugtide.llm.dataset import prepare_for_long_texts, read_corpus_table
from plugtide.llm.words import to_utf8_bytes
from plugtide.scratch import materialize
from plugtide.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, too short, repetitive or outliers for their language and source."""
    prepare_for_long_texts(spark)
    return quality.drop_low_quality(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per SimHash cluster, choosing the lowest id. Rows with a null id are kept."""
    prepare_for_long_texts(spark)
    return simhash.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Rows with null text are kept."""
    return decontamination.drop_contaminated(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with placeholders, keeping every row. Null text stays null."""
    prepare_for_long_texts(spark)
    return pii.redact_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's ``token_ids`` (none for null text), token count and round-trip check result."""
    prepare_for_long_texts(spark)
    tokenized_df = bpe.Tokenizer(spark).round_trip(docs)
    return tokenized_df.select(
        "doc_id",
        "token_ids",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        (F.col("decoded") == to_utf8_bytes()).alias("decodes_to_text"),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("pii_redaction", redact_personal_data),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents and return the final materialized result."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "dataset", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token ids")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.dataset).write.parquet(
        arguments.output
    )
