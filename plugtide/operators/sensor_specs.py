"""Sensor specifications, resolved from device profiles and the preset catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plugtide.errors import DataError
from plugtide.functions.json_values import (
    as_number,
    as_string,
    extract_numeric_text,
    with_parsed_json,
)
from plugtide.functions.numbers import is_finite
from plugtide.operators.skew import broadcast_if_small, lookup_join
from plugtide.schemas import SENSOR_KEY
from plugtide.scratch import materialize

# The fields are variants so that a wrong JSON type is detected instead of silently coerced.
PROFILE_SCHEMA = (
    "struct<sensors: array<struct<"
    "name: variant, hz: variant, burst: variant, lo: variant, hi: variant, units: variant>>>"
)


def _parse_named_entries(configs: DataFrame) -> DataFrame:
    return (
        with_parsed_json(configs, F.col("profile"), "settings", PROFILE_SCHEMA)
        .select(
            "device_id", F.posexplode("settings.sensors").alias("entry_no", "entry")
        )
        .withColumn("sensor_type", as_string("entry.name"))
        .filter("sensor_type IS NOT NULL")
    )


def parse_profile_entries(configs: DataFrame) -> DataFrame:
    """Return one row per named entry in a profile's ``sensors``.

    A field of the wrong type is treated as missing. A ``burst`` that overflows 32 bits becomes null
    instead of taking the default.
    """
    return _parse_named_entries(configs).select(
        "device_id",
        "entry_no",
        "sensor_type",
        F.coalesce(as_number("entry.hz"), F.lit(1.0)).alias("hz"),
        F.coalesce(as_number("entry.burst"), F.lit(1.0)).try_cast("int").alias("burst"),
        as_number("entry.lo").alias("lo"),
        as_number("entry.hi").alias("hi"),
        as_string("entry.units").alias("units"),
    )


def requested_rates(configs: DataFrame) -> DataFrame:
    """Return the last entry's ``hz`` and truncated ``burst`` per device and sensor type.

    As in the publisher, numeric strings and booleans are coerced to numbers. Anything else defaults to 1.
    """

    def last_numeric_value(field: str) -> Column:
        number = extract_numeric_text(F.to_json(f"entry.{field}")).try_cast("double")
        return F.max_by(F.coalesce(number, F.lit(1.0)), "entry_no").alias(field)

    rates = (
        _parse_named_entries(configs)
        .groupBy(*SENSOR_KEY)
        .agg(last_numeric_value("hz"), last_numeric_value("burst"))
    )
    return rates.withColumn("burst", F.expr("burst - nanvl(burst % 1, 0)"))


def effective_entries(configs: DataFrame) -> DataFrame:
    """Deduplicate profile entries by device and sensor type, keeping the last entry."""
    last_entry = F.max_by(
        F.struct("hz", "burst", "lo", "hi", "units"), "entry_no"
    ).alias("last")
    return (
        parse_profile_entries(configs)
        .groupBy(*SENSOR_KEY)
        .agg(last_entry)
        .select(*SENSOR_KEY, "last.*")
    )


def with_presets(entries: DataFrame, presets: DataFrame) -> DataFrame:
    """Fill null ``lo``, ``hi`` and ``units`` from the preset catalog, and add ``status``."""
    catalog = presets.select(
        "sensor_type", F.struct("lo", "hi", "units").alias("preset")
    )
    status = """CASE WHEN preset IS NOT NULL THEN 'preset'
                     WHEN lo IS NULL OR hi IS NULL OR units IS NULL THEN 'error'
                     ELSE 'custom' END"""
    filled_columns = {
        name: F.coalesce(name, f"preset.{name}") for name in ("lo", "hi", "units")
    }
    return (
        entries.join(broadcast_if_small(catalog), "sensor_type", "left")
        .withColumns(filled_columns | {"status": F.expr(status)})
        .select(*entries.columns, "status")
    )


def resolve_profiles(
    configs: DataFrame, presets: DataFrame, strict: bool = False
) -> DataFrame:
    """Resolve the range and units of every profile entry, using presets as defaults.

    A sensor without a preset must specify ``lo``, ``hi`` and ``units``. Otherwise its ``status`` is
    ``error``, or ``DataError`` is raised if ``strict`` is set.
    """
    resolved = with_presets(parse_profile_entries(configs), presets)
    if strict and (invalid_entry := resolved.filter("status = 'error'").first()):
        raise DataError(
            f"Sensor {invalid_entry.sensor_type!r} of device {invalid_entry.device_id!r} has no preset, "
            "so its profile entry must give lo, hi and units."
        )
    return resolved


def check_readings(
    readings: DataFrame, configs: DataFrame, presets: DataFrame
) -> DataFrame:
    """Validate each reading, returning its expected range and units along with a ``verdict``."""
    entries = materialize(
        effective_entries(configs).select(*SENSOR_KEY, "lo", "hi", "units")
    )
    readings_with_specs = (
        readings.withColumnRenamed("units", "reported_units")
        .transform(lookup_join, entries, SENSOR_KEY, "left")
        .transform(with_presets, presets)
    )
    verdict = (
        F.when(F.expr("status = 'error'"), "no_spec")
        .when(F.isnull("value") | ~is_finite("value"), "no_value")
        .when(F.expr("value < lo"), "low")
        .when(F.expr("value > hi"), "high")
        .when(F.expr("reported_units IS DISTINCT FROM units"), "wrong_units")
        .otherwise("ok")
    )
    expected_units = F.col("units").alias("expected_units")
    return readings_with_specs.select(
        *SENSOR_KEY, "ts", "value", "lo", "hi", expected_units, verdict.alias("verdict")
    )
