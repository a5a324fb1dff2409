"""Format conversations as training text with a loss mask, using only native Spark expressions.

    <|im_start|>user<|im_sep|>Hello<|turn|>Anyone there?<|im_end|><|im_start|>assistant<|im_sep|>Yes<|im_end|>

Consecutive turns with the same role are merged into one message with a delimiter between them. Both
merging and the escaping of control strings are reversible, so the turns can be parsed back exactly.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plugtide.llm.arrays import SPANS

TURNS_PER_PART = 1024

_NULL_TURN_BUCKET = 2**63 - 1


@dataclass(frozen=True)
class ChatTemplate:
    """Message delimiters and other reserved strings that a tokenizer would treat as control tokens.

    A control string within a text is escaped by inserting a backslash after its first character,
    even if it already has backslashes there. All other text is unchanged.
    """

    start: str = "<|im_start|>"
    body: str = "<|im_sep|>"
    next_turn: str = "<|turn|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    trained_role: str = "assistant"

    def __post_init__(self):
        controls = self._controls()
        tail_chars = "".join(control[1:] for control in controls)
        has_prefix = any(
            sum(other.startswith(control) for other in controls) > 1
            for control in controls
        )
        if has_prefix or any(
            len(control) < 2 or "\\" in control or control[0] in tail_chars
            for control in controls
        ):
            raise ValueError(
                "Control strings must have two characters, no backslash, and no way to overlap"
            )

    def _controls(self) -> tuple[str, ...]:
        return self.start, self.body, self.next_turn, self.end, *self.reserved

    def _openings(self) -> str:
        """Return a regex matching the first character of a control string, escaped any number of times."""
        return "|".join(
            rf"{re.escape(control[0])}(?=\\*+{re.escape(control[1:])})"
            for control in self._controls()
        )

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, f"({self._openings()})", r"$1\\")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"({self._openings()})\\", "$1")

    def turns(self, formatted: Column) -> Column:
        """Parse formatted text back into an array of ``(role, text)`` turns."""

        def parse_message(message: Column) -> Column:
            role = self.unescape(
                F.substring_index(message, self.body, 1).substr(
                    len(self.start) + 1, 2**31 - 1
                )
            )
            texts = F.split(
                F.substring_index(message, self.body, -1), re.escape(self.next_turn)
            )
            return F.transform(
                texts,
                lambda text: F.struct(
                    role.alias("role"), self.unescape(text).alias("text")
                ),
            )

        return F.flatten(
            F.transform(
                F.array_remove(F.split(formatted, re.escape(self.end)), ""),
                parse_message,
            )
        )

    def trained_texts(self, formatted: Column, loss_spans: Column) -> Column:
        """Extract the unescaped text of each span in the loss mask."""
        return F.transform(
            loss_spans,
            lambda span: self.unescape(
                formatted.substr(span.start + 1, span.end - span.start)
            ),
        )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Format ``(conv_id, turn, role, text)`` rows as ``(conv_id, part, formatted, loss_spans)``.

    ``loss_spans`` are end-exclusive code point ranges covering only the trained role's texts.
    Each row holds at most ``turns_per_part`` turns. Longer conversations are split into well-formed
    parts ordered by ``part``: ``stretch`` is the bucket of turn numbers used for partitioning, and
    ``overflow`` numbers the extra parts needed when duplicate turn numbers overfill a bucket.

    A null text or role is treated as empty. Turns are sorted by number, nulls last, then by role and
    text. Duplicate rows are preserved. Rows with a null ``conv_id`` form one conversation.
    Other columns are ignored, and empty input returns no rows.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    )
    row_index = (
        F.row_number().over(
            Window.partitionBy("conv_id", "stretch").orderBy("turn", "role", "text")
        )
        - 1
    )
    parts = (
        turns.select(
            "conv_id",
            _get_turn_bucket(turns_per_part).alias("stretch"),
            "turn",
            role,
            text,
        )
        .withColumn("overflow", F.floor(row_index / turns_per_part))
        .groupBy("conv_id", "stretch", "overflow")
        .agg(
            F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias(
                "turns"
            )
        )
    )
    return parts.withColumn(
        "pieces", _render_segments(_merge_consecutive_turns(F.col("turns")), template)
    ).select(
        "conv_id",
        F.struct("stretch", "overflow").alias("part"),
        F.array_join(F.transform("pieces", lambda segment: segment.text), "").alias(
            "formatted"
        ),
        _compute_loss_spans(F.col("pieces")).alias("loss_spans"),
    )


def find_split_conversations(
    turns: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Return each ``conv_id`` that ``format_conversations`` splits into parts, without reading the text."""
    bucket = _get_turn_bucket(turns_per_part)
    is_split = (F.min(bucket) < F.max(bucket)) | (F.count("*") > turns_per_part)
    return (
        turns.groupBy("conv_id")
        .agg(is_split.alias("is_cut"))
        .filter("is_cut")
        .select("conv_id")
    )


def _get_turn_bucket(turns_per_part: int) -> Column:
    return F.coalesce(F.expr(f"turn div {turns_per_part:d}"), F.lit(_NULL_TURN_BUCKET))


def _merge_consecutive_turns(turns: Column) -> Column:
    """Merge consecutive turns with the same role into one ``(role, texts)`` message."""

    def add_turn(messages: Column, turn: Column) -> Column:
        last = F.try_element_at(messages, F.lit(-1))
        updated_last = last.withField("texts", F.array_append(last.texts, turn.text))
        merged = F.array_append(
            F.slice(messages, 1, F.size(messages) - 1), updated_last
        )
        appended = F.array_append(
            messages,
            F.struct(turn.role.alias("role"), F.array(turn.text).alias("texts")),
        )
        return F.when(last.role == turn.role, merged).otherwise(appended)

    return F.aggregate(
        turns,
        F.array().cast("array<struct<role: string, texts: array<string>>>"),
        add_turn,
    )


def _render_segments(messages: Column, template: ChatTemplate) -> Column:
    """Render messages as ordered ``(text, trained)`` segments of delimiters and escaped text."""

    def to_segment(text: Column, trained: Column | bool = False) -> Column:
        return F.struct(text.alias("text"), F.lit(trained).alias("trained"))

    def render_message(message: Column) -> Column:
        header = F.concat(
            F.lit(template.start), template.escape(message.role), F.lit(template.body)
        )

        def render_turn(text: Column, index: Column) -> Column:
            prefix = F.when(index == 0, header).otherwise(template.next_turn)
            return F.array(
                to_segment(prefix),
                to_segment(
                    template.escape(text), message.role == template.trained_role
                ),
            )

        return F.array_append(
            F.flatten(F.transform(message.texts, render_turn)),
            to_segment(F.lit(template.end)),
        )

    return F.flatten(F.transform(messages, render_message))


def _compute_loss_spans(segments: Column) -> Column:
    def add_segment(acc: Column, segment: Column) -> Column:
        end = acc.offset + F.length(segment.text)
        appended = F.array_append(
            acc.spans, F.struct(acc.offset.alias("start"), end.alias("end"))
        )
        return F.struct(
            end.alias("offset"),
            F.when(segment.trained, appended).otherwise(acc.spans).alias("spans"),
        )

    initial = F.struct(
        F.lit(0).cast("bigint").alias("offset"), F.array().cast(SPANS).alias("spans")
    )
    return F.aggregate(segments, initial, add_segment, lambda acc: acc.spans)
