"""Parsing and validation of the lines in recorded plug files."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plugtide.functions.evaluation import with_column_evaluated_once
from plugtide.functions.numbers import parse_decimal, parse_integer
from plugtide.functions.text import csv_fields
from plugtide.operators.skew import broadcast_if_small, lookup_join
from plugtide.scratch import materialize

# The fields of a recorded line, in file order. The id and the timestamp are passed through as strings.
PLUG_FILE_FIELDS = {
    "id": "string",
    "timestamp": "string",
    "value": "double",
    "property": "bigint",
    "plug_id": "bigint",
    "household_id": "bigint",
    "house_id": "bigint",
}
LINES_PER_BLOCK = 65_536

# Fast path: nearly all lines match this pattern, and a match is guaranteed to be valid.
_SIMPLE_LINE_PATTERN = (
    r'\A(?:[^",]*+,){2}-?[0-9]{1,18}+(?:\.[0-9]++)?+(?:,[0-9]{1,18}+){4}\z'
)
_PARSERS = {
    "string": lambda text: text,
    "double": parse_decimal,
    "bigint": parse_integer,
}


def parse_plug_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into a typed ``reading`` struct, adding a ``reason`` if the line is invalid."""
    reading = F.struct(
        *(
            _PARSERS[field_type](F.get("_fields", position)).alias(name)
            for position, (name, field_type) in enumerate(PLUG_FILE_FIELDS.items())
        )
    )
    integer_fields = [
        name for name, field_type in PLUG_FILE_FIELDS.items() if field_type == "bigint"
    ]
    reason = (
        F.when(F.trim("line_text") == "", "blank")
        .when(F.size("_fields") != len(PLUG_FILE_FIELDS), "field_count")
        .when(F.isnull("reading.value"), "bad_value")
        .when(
            F.expr(" OR ".join(f"reading.{name} IS NULL" for name in integer_fields)),
            "bad_integer",
        )
    )
    split_lines = lines.withColumn("_fields", csv_fields(F.col("line_text")))
    return (
        with_column_evaluated_once(split_lines, "reading", reading)
        .withColumn("reason", reason)
        .drop("_fields")
    )


def extract_valid_readings(parsed_lines: DataFrame) -> DataFrame:
    """Return the readings from valid lines, flattened into seven columns."""
    return parsed_lines.filter("reason IS NULL").select("reading.*")


def find_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return lines that cannot be replayed, with their location and reason. Fast-path lines skip parsing."""
    parsed_lines = parse_plug_lines(
        lines.filter(~F.col("line_text").rlike(_SIMPLE_LINE_PATTERN))
    )
    return parsed_lines.filter("reason IS NOT NULL").select(
        "file_name", "line_no", "reason", "line_text"
    )


def _find_cutoff_blocks(lines: DataFrame, max_lines: int) -> DataFrame:
    """Return the block where each file's replay stops, with line counts and boundary line numbers."""
    running_window = Window.partitionBy("file_name").orderBy("block")
    file_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        parse_plug_lines(lines)
        .groupBy("file_name", "block")
        .agg(
            F.count("*").alias("size"),
            F.max("line_no").alias("block_end"),
            F.expr("min(line_no) FILTER (WHERE reason IS NOT NULL)").alias("first_bad"),
        )
        .withColumns(
            {
                "before": F.sum("size").over(running_window) - F.col("size"),
                "previous_end": F.lag("block_end").over(running_window),
                "first_bad": F.min("first_bad").over(file_window),
                "lines": F.sum("size").over(file_window),
            }
        )
        .filter(f"before < {max_lines} AND (previous_end >= first_bad) IS NOT TRUE")
        .withColumn("is_last_reached", F.lead("block").over(running_window).isNull())
        .filter("is_last_reached")
    )


def compute_replay_bounds(
    lines: DataFrame, limit: int, block_size: int = LINES_PER_BLOCK
) -> DataFrame:
    """Compute where each file's replay stops: at an invalid line, after ``limit`` lines or at end of file.

    A limit of 0 or less means unlimited. Returns the ``sent`` line count, the ``last_line_no`` sent,
    the ``stop_reason`` and the ``unsent`` line count. Files are aggregated in blocks of line
    numbers, so only the cutoff block needs to be sorted.
    """
    max_lines = limit if limit > 0 else 2**63 - 1
    lines = lines.withColumn("block", F.expr(f"line_no div {block_size}"))
    cutoff_blocks = broadcast_if_small(
        materialize(_find_cutoff_blocks(lines, max_lines))
    )
    block_window = Window.partitionBy("file_name", "block").orderBy("line_no")
    is_sent = f"position <= {max_lines} AND (line_no >= first_bad) IS NOT TRUE"
    return (
        lines.join(cutoff_blocks, ["file_name", "block"])
        .withColumn("position", F.col("before") + F.row_number().over(block_window))
        .groupBy("file_name", "block", "before", "previous_end", "first_bad", "lines")
        .agg(
            F.expr(f"before + count_if({is_sent})").alias("sent"),
            F.expr(f"max(line_no) FILTER (WHERE {is_sent})").alias("last_in_block"),
        )
        .selectExpr(
            "file_name",
            "sent",
            "coalesce(last_in_block, previous_end) AS last_line_no",
            f"""CASE WHEN sent = {max_lines} THEN 'limit'
                     WHEN first_bad IS NOT NULL THEN 'bad_line'
                     ELSE 'end' END AS stop_reason""",
            "lines - sent AS unsent",
        )
    )


def filter_lines_within_bounds(lines: DataFrame, bounds: DataFrame) -> DataFrame:
    """Return the lines counted as sent in the materialized output of ``compute_replay_bounds``."""
    lines_with_bounds = lookup_join(
        lines, bounds.select("file_name", "last_line_no"), ["file_name"]
    )
    return lines_with_bounds.filter("line_no <= last_line_no").drop("last_line_no")
