"""Quality filters with thresholds learned per language and source, using only Spark expressions.

Signal distributions vary by group: German words are longer than English ones, and forums have more
symbols than newspapers. Each signal's quartiles are therefore estimated per language and source with
mergeable KLL sketches, and a document is rejected if it is an outlier within its own group. Unlike a
fixed percentile cutoff, these Tukey fences reject nothing from a homogeneous group.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.llm.joins import filter_by_keys
from plugtide.operators.skew import lookup_join
from plugtide.scratch import Scratch, materialize

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Tukey's extreme outliers lie this many interquartile ranges beyond a quartile.
FENCE_MULTIPLIER = 3.0
MIN_GROUP_DOCUMENTS = 100
# Ranks are exact up to this many documents, and within about 0.1% beyond.
SKETCH_SIZE = 2048

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_MERGE_FAN_IN = 64


@dataclass(frozen=True)
class QualityRule:
    """An outlier check on a quality signal, the ratio of two ``compute_text_counts`` columns.

    High values indicate low quality, as do low values if ``two_sided`` is set. ``least_spread`` is the
    smallest meaningful difference in the signal. It acts as a floor on the interquartile range, which
    can be near zero, for example when most documents contain no symbols.
    """

    name: str
    numerator: str
    denominator: str
    least_spread: float
    two_sided: bool = False

    def signal(self) -> Column:
        return F.try_divide(self.numerator, self.denominator)


QUALITY_RULES = (
    QualityRule(
        "word_length", "word_chars", "n_words", least_spread=0.75, two_sided=True
    ),
    QualityRule("symbols", "n_symbols", "n_words", least_spread=0.03),
    QualityRule("capitals", "n_capitals", "word_chars", least_spread=0.08),
    QualityRule("non_letters", "n_non_letters", "word_chars", least_spread=0.06),
    QualityRule("duplicate_lines", "n_dup_lines", "n_lines", least_spread=0.1),
    QualityRule("repeated_words", "n_repeat_words", "n_words", least_spread=0.1),
)


def compute_text_counts(documents: DataFrame) -> DataFrame:
    """Return each row's ``doc_id``, ``row_hash``, ``lang`` and ``source`` with counts over its full text.

    Words are split on ASCII whitespace, and a null text has none. The counts are ``n_words``,
    ``word_chars`` (code points in words), ``n_symbols`` (any of ``#*$%&|<>``), ``n_capitals``,
    ``n_non_letters`` (in words), ``n_lines`` (non-blank lines), ``n_dup_lines`` (duplicates of an
    earlier line) and ``n_repeat_words`` (words in a trigram that occurs more than once in the text).
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    group_cols = [F.col(name).cast("string") for name in ("lang", "source")]
    tokenized_df = documents.select(
        "doc_id",
        _row_hash().alias("row_hash"),
        *group_cols,
        F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
        # Stripping a-z and whitespace leaves a short string, so the three character counts share one full scan.
        F.regexp_replace(text, r"[a-z\x20\x09-\x0D]+", "").alias("marked"),
    )
    trigrams_df = tokenized_df.withColumn(
        "windows", _build_sorted_trigrams(F.col("words"))
    )
    repeats_df = trigrams_df.withColumn(
        "repeats", _find_repeated_trigram_starts(F.col("windows"))
    )
    repeated_positions = F.flatten(
        F.transform("repeats", lambda start: F.array(start, start + 1, start + 2))
    )

    def count_chars(pattern: str) -> Column:
        return F.length("marked") - F.length(F.regexp_replace("marked", pattern, ""))

    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.array_join("words", "")),
        "n_symbols": count_chars(r"[#*$%&|<>]+"),
        "n_capitals": count_chars(r"\p{Lu}+"),
        "n_non_letters": count_chars(r"[^\p{L}\p{M}]+"),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": F.size(F.array_distinct(repeated_positions)),
    }
    count_cols = [count.cast("bigint").alias(name) for name, count in counts.items()]
    return repeats_df.select("doc_id", "row_hash", "lang", "source", *count_cols)


def _row_hash() -> Column:
    """Hash a row to distinguish rows with the same id. ``xxhash64`` skips nulls, so null flags are included."""
    columns = [F.col(name) for name in ("text", "lang", "source")]
    return F.xxhash64(*columns, *(column.isNull() for column in columns))


def _build_sorted_trigrams(words: Column) -> Column:
    """Return every word trigram with its start position, sorted so that duplicates are adjacent."""
    n_trigrams = F.size(words) - 2
    shifted_words = [
        F.slice(words, start, n_trigrams).alias(f"word{start}") for start in (1, 2, 3)
    ]
    trigrams = F.sort_array(
        F.arrays_zip(*shifted_words, F.sequence(F.lit(1), n_trigrams).alias("start"))
    )
    return F.when(n_trigrams > 0, trigrams).otherwise(F.array())


def _find_repeated_trigram_starts(trigrams: Column) -> Column:
    def is_equal(left: Column, right: Column) -> Column:
        return (
            (left.word3 == right.word3)
            & (left.word2 == right.word2)
            & (left.word1 == right.word1)
        )

    def has_duplicate(trigram: Column, index: Column) -> Column:
        return is_equal(trigram, F.get(trigrams, index - 1)) | is_equal(
            trigram, F.get(trigrams, index + 1)
        )

    return F.filter(trigrams, has_duplicate).getField("start")


def _fails_base_rules() -> Column:
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return (F.col("n_words") < MIN_WORDS) | is_repetitive


def _null_safe_group_key() -> Column:
    """Return a null-safe join key on language and source."""
    return F.struct("lang", "source")


def learn_thresholds(
    counts_df: DataFrame,
    rules: Sequence[QualityRule] = QUALITY_RULES,
    fence_spreads: float = FENCE_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Learn outlier thresholds from the output of ``compute_text_counts``.

    Returns one row per ``lang`` and ``source``, where ``fences`` holds each rule's (low, high) bounds.
    Every document that passes the base rules is added to its group's sketches. A group with fewer than
    ``min_group_documents`` falls back to its language's fences, from the merged sketches of all
    sources, and then to the corpus-wide fences if the language also has too few documents.
    """

    def merge_sketches(df: DataFrame, *keys: Column | str) -> DataFrame:
        merge_aggs = [
            F.kll_merge_agg_double(rule.name, SKETCH_SIZE).alias(rule.name)
            for rule in rules
        ]
        return df.groupBy(*keys).agg(F.sum("documents").alias("documents"), *merge_aggs)

    def compute_fence(rule: QualityRule) -> Column:
        q1, q3 = (
            F.kll_sketch_get_quantile_double(rule.name, F.lit(rank))
            for rank in (0.25, 0.75)
        )
        margin = fence_spreads * F.greatest(q3 - q1, F.lit(rule.least_spread))
        low = q1 - margin if rule.two_sided else F.lit(0.0)
        return F.struct(low.alias("low"), (q3 + margin).alias("high")).alias(rule.name)

    fences = F.struct(*map(compute_fence, rules))
    fences_or_null = F.when(F.col("documents") >= min_group_documents, fences)
    lang_key = F.struct("lang").alias("language")
    # Each group has one sketch per input partition. Merge in two stages so no single task merges them all.
    bucket = F.floor(F.spark_partition_id() / _MERGE_FAN_IN)
    by_bucket = (
        counts_df.filter(~_fails_base_rules())
        .withColumn("lane", bucket)
        .groupBy("lang", "source", "lane")
    )
    sketch_aggs = [
        F.kll_sketch_agg_double(rule.signal(), SKETCH_SIZE).alias(rule.name)
        for rule in rules
    ]
    with Scratch(counts_df.sparkSession) as scratch:
        partial_sketches_df = by_bucket.agg(
            F.count("*").alias("documents"), *sketch_aggs
        )
        group_sketches_df = scratch.materialize(
            merge_sketches(partial_sketches_df, "lang", "source")
        )
        source_buckets_df = merge_sketches(
            group_sketches_df, "lang", F.pmod(F.hash("source"), F.lit(_MERGE_FAN_IN))
        )
        lang_sketches_df = scratch.materialize(
            merge_sketches(source_buckets_df, "lang")
        )
        lang_fences_df = lang_sketches_df.select(
            lang_key, fences_or_null.alias("of_language")
        )
        corpus_fences = (
            merge_sketches(lang_sketches_df)
            .filter(F.col("documents") > 0)
            .select(fences)
            .scalar()
        )
        group_fences_df = group_sketches_df.select(
            "lang", "source", lang_key, fences_or_null.alias("own")
        )
        bounds = F.coalesce("own", "of_language", corpus_fences).alias("fences")
        return materialize(
            lookup_join(group_fences_df, lang_fences_df, ["language"]).select(
                "lang", "source", bounds
            )
        )


def evaluate_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES, **learning
) -> DataFrame:
    """Return ``compute_text_counts`` and quality flags for each row of ``(doc_id, text, lang, source)``.

    ``base_failed`` flags texts with fewer than 50 words (including null and empty texts) or with over
    half of their words repeated. For all other texts, ``broken_rules`` lists the rules whose signal is
    outside the inclusive bounds from ``learn_thresholds``. ``kept`` is true if both checks pass.

    A null language or source forms its own group. Duplicate rows are each counted and returned, null
    ids are passed through, other columns are ignored, and empty input produces empty output.
    """
    counts_df = materialize(compute_text_counts(documents))
    fences_df = learn_thresholds(counts_df, rules, **learning).select(
        _null_safe_group_key().alias("group"), "fences"
    )
    joined_df = lookup_join(
        counts_df.withColumn("group", _null_safe_group_key()),
        fences_df,
        ["group"],
        "left",
    )

    def flag_violation(rule: QualityRule) -> Column:
        fence = F.col("fences")[rule.name]
        return F.when(
            ~_fails_base_rules() & ~rule.signal().between(fence.low, fence.high),
            rule.name,
        )

    violations = F.array_compact(F.array(*map(flag_violation, rules)))
    flagged_df = joined_df.select(
        *counts_df.columns,
        _fails_base_rules().alias("base_failed"),
        violations.alias("broken_rules"),
    )
    return flagged_df.withColumn(
        "kept", ~F.col("base_failed") & (F.size("broken_rules") == 0)
    )


def drop_low_quality(
    documents: DataFrame, rules: Sequence[QualityRule] = QUALITY_RULES, **learning
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, preserving all input columns."""
    flagged_df = evaluate_quality(documents, rules, **learning)
    rejected_df = materialize(
        flagged_df.filter(~F.col("kept")).select("doc_id", "row_hash")
    )
    return filter_by_keys(
        documents, [F.col("doc_id"), _row_hash()], rejected_df, "anti"
    )
