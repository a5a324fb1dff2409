"""Row-by-row reference implementations of the parsing and iterative jobs, in plain Python."""

import csv
import json
import math
import re
import statistics
from collections import defaultdict
from dataclasses import dataclass
from datetime import datetime
from decimal import Decimal
from fnmatch import fnmatchcase

INVALID_JSON = object()

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def group_by_key(pairs) -> dict:
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return dict(groups)


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def decimal_in(text):
    is_number = text is not None and re.fullmatch(f" *{_DECIMAL_PATTERN} *", text)
    return float(text) if is_number and math.isfinite(float(text)) else None


def null_on_overflow(number, bits):
    return (
        number
        if number is not None and -(2 ** (bits - 1)) <= number < 2 ** (bits - 1)
        else None
    )


def integer_in(text):
    return (
        null_on_overflow(int(text), 64)
        if re.fullmatch(" *[+-]?[0-9]+ *", text)
        else None
    )


def parse_csv_line(line):
    return next(csv.reader([line])) or [""]


def plug_line(text):
    """Parse a line into its seven typed fields, or return the rejection reason if it is invalid."""
    fields = parse_csv_line(text)
    if len(fields) != 7:
        return "field_count" if text.strip(" ") else "blank"
    reading = (*fields[:2], decimal_in(fields[2]), *map(integer_in, fields[3:]))
    if None in reading:
        return "bad_value" if reading[2] is None else "bad_integer"
    return reading


def parse_strict_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return INVALID_JSON


def only(allowed_types, value):
    """Return the value if its type is allowed, else None. Types match exactly so a bool is not a number."""
    return value if type(value) in allowed_types else None


def coerce_number(value):
    if isinstance(value, str):
        return Decimal(value) if re.fullmatch(_DECIMAL_PATTERN, value) else None
    return Decimal(value) if isinstance(value, int | float) else None


def parse_timestamp(text):
    if not re.fullmatch(r"[\d-]{10}T[\d:.]+(Z|[+-][\d:]+)", text or ""):
        return None
    try:
        return datetime.fromisoformat(text)
    except ValueError:
        return None


def extract_promoted_fields(document):
    """Return the document's promoted ``sensor_type``, ``ts`` and ``value`` fields."""
    value = only({int, float}, document.get("value"))
    timestamp = parse_timestamp(only({str}, document["ts"]))
    return (
        only({str}, document["sensorType"]),
        timestamp,
        None if value is None else float(value),
    )


def with_defaults(document, arrived_at):
    timestamp = arrived_at.isoformat(timespec="microseconds").replace("+00:00", "Z")
    return {
        "ts": timestamp,
        "sensorType": document.get("sensor_type", "unknown"),
    } | document


def extract_lineage(doc):
    try:
        lineage = parse_strict_json(doc)["_meta"]["kafka"]
        coordinates = lineage["topic"], lineage["partition"], lineage["offset"]
    except (KeyError, TypeError):
        return None
    return coordinates if tuple(map(type, coordinates)) == (str, int, int) else None


class BrokerRecord:
    """A ``broker_messages`` row and its expected parsing results."""

    def __init__(self, row):
        self.coordinates = row[:3]
        self.arrived_at = row[5]
        self.key, self.text = (
            None if b is None else str(b, "utf-8", "replace") for b in row[3:5]
        )
        self.payload = parse_strict_json(self.text)
        self.fields = only({dict}, self.payload) or {}

    @property
    def reason(self):
        meta = self.fields.get("_meta", {})
        if type(meta) is not dict:
            return "meta_not_object"
        return None if type(meta.get("kafka", {})) is dict else "lineage_not_object"

    @property
    def inferred(self):
        """The inferred sensor type and the field it was inferred from."""
        field_names = ["sensorType", "sensor_type", "type", "name", "sensor"]
        candidates = [
            (only({str}, self.fields.get(name)), name) for name in field_names
        ] + [(self.key, "key")]
        non_blank = (
            (text.strip(), origin)
            for text, origin in candidates
            if text and not text.isspace()
        )
        return next(non_blank, (self.coordinates[0], "topic"))

    @property
    def shape(self):
        shapes = {
            dict: "object",
            list: "values",
            int: "value",
            float: "value",
            bool: "value",
        }
        return "value" if self.text is None else shapes.get(type(self.payload), "raw")

    @property
    def raw_text(self):
        if type(self.payload) is str:
            return self.payload
        return self.text if self.shape == "raw" else None

    @property
    def document(self):
        content = (
            self.raw_text if self.shape == "raw" or self.text is None else self.payload
        )
        payload_fields = (
            self.fields if self.shape == "object" else {self.shape: content}
        )
        alias = only({str}, payload_fields.get("sensor_type"))
        meta = payload_fields.get("_meta", {})
        lineage = dict(
            zip(["topic", "partition", "offset", "key"], [*self.coordinates, self.key])
        )
        return {
            "sensorType": self.inferred[0] if alias is None else alias,
            **payload_fields,
            "_meta": meta | {"kafka": meta.get("kafka", {}) | lineage},
        }


@dataclass
class ResultFile:
    name: str
    header: list[str]
    rows: list[list[str]]

    @property
    def is_readable(self):
        return all(len(row) <= len(self.header) for row in self.rows)

    def column(self, name):
        """Return the column's numeric values, or None if neither it nor its one-letter alias exists."""
        for column_name in [name] if name.endswith("_s") else [name, name[0]]:
            if column_name in self.header:
                i = self.header.index(column_name)
                return [
                    decimal_in(row[i]) if i < len(row) else None for row in self.rows
                ]
        return None

    def table(self):
        names = ["maps", "reduces", "executors", "iter_total_s", "mapreduce_s"]
        return list(
            zip(*(self.column(name) or [None] * len(self.rows) for name in names))
        )

    def verdict(self):
        """Return the file's status and experiment label."""
        if not self.rows or not self.is_readable:
            return "unreadable" if self.rows else "empty", None
        columns = {
            name[0].upper(): self.column(name)
            for name in ["maps", "reduces", "executors"]
        }
        first_values = {
            prefix: values[0] for prefix, values in columns.items() if values
        }
        if None in first_values.values():
            return "bad_label", None
        return (
            "ok",
            "_".join(f"{prefix}{math.trunc(n)}" for prefix, n in first_values.items())
            or "exp",
        )


def result_files(rows):
    for name, text in rows:
        if fnmatchcase(name, "results_*.csv"):
            header, *data = [
                parse_csv_line(line) for line in text.splitlines() if line.strip()
            ] or [[]]
            yield ResultFile(
                name, [column_name.lower() for column_name in header], data
            )


def estimate_load_levels(values, max_iterations=20):
    """Return the reading count, on-state reading count, standby load and running load."""
    if len(set(values)) == 1:
        return len(values), 0, values[0], None
    threshold = statistics.fmean(values)
    for _ in range(max_iterations):
        on_values = [value for value in values if value > threshold]
        levels = statistics.fmean(
            v for v in values if v <= threshold
        ), statistics.fmean(on_values)
        threshold = sum(levels) / 2
    return len(values), len(on_values), *levels


def compute_clipped_stats(values, max_iterations=10):
    """Compute summary statistics after iterative 3-sigma clipping.

    Return the reading count, the inlier count, the number of iterations that removed outliers,
    and the mean, standard deviation, minimum and maximum of the inliers.
    """
    inliers, clip_count = values, 0
    for _ in range(max_iterations):
        mean, stddev = statistics.mean(inliers), statistics.pstdev(inliers)
        in_range = [value for value in inliers if abs(value - mean) <= 3 * stddev]
        inliers, clip_count = in_range, clip_count + (len(in_range) < len(inliers))
    stats = (
        statistics.mean(inliers),
        statistics.pstdev(inliers),
        min(inliers),
        max(inliers),
    )
    return len(values), len(inliers), clip_count, *stats
