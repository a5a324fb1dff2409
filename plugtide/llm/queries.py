"""Queries that apply each corpus operator to a full dataset table, as functions of ``(spark, data_dir)``.

The operators return texts, spans, token ids and files. These queries summarize them as counts and
digests, which are small enough to store with every run and to compare between runs.
"""

import hashlib
import itertools
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from plugtide.llm import bpe, chat, decontamination, katz, pii, quality, simhash, warc
from plugtide.llm.capture_index import build_capture_index
from plugtide.llm.dataset import read_corpus_table
from plugtide.llm.joins import filter_by_keys
from plugtide.llm.substring_dedup import remove_repeated_windows
from plugtide.llm.suffix_dedup import remove_repeated_passages
from plugtide.llm.words import batch_by_size
from plugtide.scratch import materialize, new_scratch_path

FOLDS, HELD_OUT_FOLD = 7, 2

_CHAT_DIGESTS_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def _sha256_of_list(values: Column | str) -> Column:
    return F.sha2(F.array_join(values, ","), 256)


def _sha256_of_words() -> Column:
    """Return the SHA-256 digest of the words in ``text``, joined by single spaces."""
    normalized_text = F.regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    return F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")


def katz_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on six of seven folds of the documents, and score all seven with it."""
    documents = read_corpus_table(spark, data_dir, "documents")
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % FOLDS).eqNullSafe(
        HELD_OUT_FOLD
    )
    model = katz.train_model(
        documents.where(~is_held_out), new_scratch_path(spark, "katz")
    )
    return katz.score_documents(documents, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the ids and decoded bytes."""
    round_trip_df = bpe.Tokenizer(spark).round_trip(
        read_corpus_table(spark, data_dir, "documents")
    )
    return round_trip_df.select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("token_ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return the merged capture index.

    The pages have no timestamps, so all are archived with the sentinel for an unknown date.
    """
    archive_dir = new_scratch_path(spark, "archives")
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"),
        archive_dir,
        F.lit(None).cast("timestamp"),
    )
    index_df = build_capture_index(
        warc.read_records(spark, archive_dir), f"{archive_dir}/index"
    )
    record_cols = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index_df.select(*record_cols, "url_key", "timestamp", "capture_no")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 13-word windows shared with the benchmark, and summarize the matched items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return decontamination.find_contamination(documents, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        _sha256_of_list("item_ids").alias("items_sha256"),
        "contaminated",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hexadecimal and the minimum id in its near-duplicate group."""
    groups_df = simhash.near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents")
    )
    return groups_df.withColumn("fingerprint", F.format_string("%016x", "fingerprint"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50+ words found in an earlier document; report their spans and a digest of the rest."""
    deduped_df = remove_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    )
    spans = F.array_join(
        F.transform("removed", lambda span: F.concat_ws(":", span.start, span.end)), ","
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        spans.alias("removed_spans"),
        _sha256_of_words(),
    )


def repeated_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word windows found in an earlier document; report word counts and a digest of the rest."""
    deduped_df = remove_repeated_windows(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduped_df.select("doc_id", "n_words", "n_removed", _sha256_of_words())


def digest_chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations, parse the output, and hash the recovered turns and loss-span text.

    Single-part conversations are hashed in place. Only multi-part conversations need another shuffle.
    """
    split_ids_df = materialize(chat.find_split_conversations(turns))
    unsplit_df, split_df = (
        _format_and_parse_conversations(
            filter_by_keys(turns, [F.col("conv_id")], split_ids_df, how)
        )
        for how in ("anti", "semi")
    )
    unsplit_digests_df = unsplit_df.withColumns(
        {f"{name}_sha256": F.sha2(name, 256) for name in ("turns", "loss")}
    )
    sorted_parts_df = split_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", "part"
    )
    split_digests_df = sorted_parts_df.mapInArrow(
        _digest_conversations, from_arrow_schema(_CHAT_DIGESTS_SCHEMA)
    )
    return unsplit_digests_df.select(_CHAT_DIGESTS_SCHEMA.names).union(split_digests_df)


def _format_and_parse_conversations(turns: DataFrame) -> DataFrame:
    template = chat.ChatTemplate()
    formatted = F.col("formatted")
    parsed_df = chat.format_conversations(turns, template).select(
        F.col("conv_id").cast("bigint"),
        "part",
        template.turns(formatted).alias("turns"),
        F.array_join(template.trained_texts(formatted, F.col("loss_spans")), "").alias(
            "loss"
        ),
        F.length(formatted).alias("formatted_chars"),
    )
    lines = F.transform(
        "turns", lambda turn: F.concat_ws("\n", turn.role, turn.text, F.lit(""))
    )
    return parsed_df.withColumns(
        {
            "n_turns": F.size("turns"),
            "turns": F.array_join(lines, "").cast("binary"),
            "loss_chars": F.length("loss"),
            "loss": F.col("loss").cast("binary"),
        }
    )


def _digest_conversations(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally, since ``sha2`` would need all its parts in a single value."""

    def compute_digest(conv_id: int | None, parts: Iterator[dict]) -> dict:
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        turns_hash = hashlib.sha256()
        loss_hash = hashlib.sha256()
        for part in parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            turns_hash.update(part["turns"])
            loss_hash.update(part["loss"])
        return {
            "conv_id": conv_id,
            "turns_sha256": turns_hash.hexdigest(),
            "loss_sha256": loss_hash.hexdigest(),
            **totals,
        }

    rows = (part for batch in batches for part in batch.to_pylist())
    digests = itertools.starmap(
        compute_digest, itertools.groupby(rows, lambda part: part["conv_id"])
    )
    for digest_batch in batch_by_size(digests, lambda _: 1, 10_000):
        yield pa.RecordBatch.from_pylist(digest_batch, _CHAT_DIGESTS_SCHEMA)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality counts, pass/fail flags, and violated group-level rules."""
    flagged_df = quality.evaluate_quality(
        read_corpus_table(spark, data_dir, "documents")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    broken_rules = F.array_join("broken_rules", ",").alias("broken_rules")
    return flagged_df.select("doc_id", *count_cols, "base_failed", "kept", broken_rules)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's unobfuscated PII by type, and list all PII spans, including obfuscated ones."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    pii_df = pii.find_personal_data(read_corpus_table(spark, data_dir, "documents"))
    plain_spans = F.filter("pii_spans", lambda span: ~span.disguised)

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter(plain_spans, lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return pii_df.select(
        "doc_id",
        *map(count_spans, pii.PII_TYPES),
        _sha256_of_list(format_spans(plain_spans)).alias("base_sha256"),
        F.array_join(format_spans(F.col("pii_spans")), ",").alias("spans"),
    )
