"""Test the energy analysis on datasets small enough to verify by hand."""

from datetime import date
from math import inf, nan

import pytest

from plugtide.operators import energy
from plugtide.plans.energy import analyze_energy, refresh_energy
from plugtide.schemas import PLUG_READINGS_SCHEMA
from plugtide.sources.filesystem import Folder
from plugtide.sources.store import read_shards
from tests.support import assert_same_rows, make_plug_reading, write_rows

SECONDS_PER_DAY = 86_400
KITCHEN = (1, 0, 0)
FLAT = (1, 1, 0)
SHED = (2, 0, 0)
CABIN = (3, 0, 0)
LOADS = {
    KITCHEN: [10.0, 20.0, 60.0, None],
    FLAT: [5.0],
    SHED: [0.0],
    CABIN: [25.0],
    (None, 0, 0): [9.0],
}
COUNTERS = {KITCHEN: [100.0, 104.0], FLAT: [7.0, 9.0, 1.0, nan], SHED: [500.0]}
READINGS = [
    make_plug_reading(n, value, measure, plug, shard=f"readings_shard{n + 1}")
    for measure, series in [(1, LOADS), (0, COUNTERS), (2, {KITCHEN: [999.0]})]
    for plug, values in series.items()
    for n, value in enumerate(values)
]
ALL_SHARDS = "readings_shard1, readings_shard2,,readings_shard3,readings_shard4"


@pytest.fixture
def source(tmp_path):
    return write_rows(tmp_path / "readings.parquet", READINGS, PLUG_READINGS_SCHEMA)


def test_job_appends_by_default_and_supports_overwrite(spark, source, tmp_path):
    expected_plug_loads = [(*KITCHEN, 30.0), (*FLAT, 5.0), (*SHED, 0.0), (*CABIN, 25.0)]
    expected_house_totals = [(1, 12.0), (2, 0.0)]
    output_dir = str(tmp_path / "results")
    for write_options, n_copies in [({}, 1), ({}, 2), ({"mode": "overwrite"}, 1)]:
        assert_same_rows(
            analyze_energy(spark, source, ALL_SHARDS, output_dir, **write_options),
            [(4, 2, 20.0, 499.0)],
        )
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/avg_load_per_plug"),
            expected_plug_loads * n_copies,
        )
        assert_same_rows(
            spark.read.parquet(f"{output_dir}/total_work_per_house"),
            expected_house_totals * n_copies,
        )


def test_rejects_unsupported_write_mode(spark, source, tmp_path):
    with pytest.raises(ValueError, match="mode"):
        analyze_energy(spark, source, ALL_SHARDS, str(tmp_path), mode="ignore")


@pytest.mark.parametrize(
    ("shards", "rows"),
    [("readings_shard4", 2), ("readings_shard4,readings_shard4,x", 4), (" ,", 0)],
)
def test_reads_shard_once_per_list_entry(spark, source, shards, rows):
    assert read_shards(spark, source, shards).count() == rows


@pytest.mark.parametrize(
    ("values", "mean", "work"),
    [([nan], nan, 0.0), ([inf, inf], inf, 0.0), ([1.0, nan, inf], nan, inf)],
)
def test_nan_propagates_to_mean_but_not_range(frame, values, mean, work):
    rows = [
        make_plug_reading(0, value, measure) for value in values for measure in (0, 1)
    ]
    summary_df = energy.summarize_energy(
        energy.aggregate_plug_totals(frame(rows, PLUG_READINGS_SCHEMA))
    )
    assert_same_rows(summary_df, [(1, 1, mean, work)])


def test_refresh_merges_each_day_once_and_recovers_from_failure(
    frame, tmp_path, monkeypatch
):
    def refresh(days, **options):
        rows = [
            make_plug_reading(d * SECONDS_PER_DAY, 10.0 * (d + 1), measure)
            for d in days
            for measure in (0, 1)
        ]
        return refresh_energy(
            frame(rows, PLUG_READINGS_SCHEMA), str(tmp_path / "table"), **options
        )

    two_day_totals = [(*KITCHEN, 2, 2, 20.0, 20.0, date(2025, 3, 5))]
    assert_same_rows(refresh([0, 2, 3], before=date(2025, 3, 6)), two_day_totals)
    assert_same_rows(refresh([0, 0, 2]), two_day_totals)

    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(Folder, "publish_text", None)
        refresh([3])
    assert_same_rows(refresh([]), two_day_totals)
    assert_same_rows(refresh([1, 3]), [(*KITCHEN, 4, 4, 25.0, 30.0, date(2025, 3, 6))])
