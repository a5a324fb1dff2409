"""Verify that physical plans contain the optimizations the jobs need to scale."""

import contextlib
import io
import re

import pytest

from plugtide.operators import energy
from plugtide.operators.plug_lines import find_invalid_lines
from plugtide.queries import all_queries
from plugtide.sources.dataset import read_table, table_path
from plugtide.sources.store import DocumentStore, read_shards
from plugtide.streaming.ingest import IngestSink
from tests.support import collect_shuffle_metrics


def explain_plan(df, mode="formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def count_plan_nodes(plan, name) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


@pytest.fixture
def query_plan(spark, awkward_dir):
    return lambda name: explain_plan(all_queries()[name](spark, awkward_dir))


def test_avg_load_uses_one_pruned_scan_and_one_shuffle_with_partial_aggregation(
    spark, awkward_dir
):
    readings = read_shards(spark, table_path(awkward_dir, "plug_readings"), "a,b")
    plan = explain_plan(energy.avg_load_per_plug(readings))
    assert count_plan_nodes(plan, "Scan") == count_plan_nodes(plan, "Exchange") == 1
    assert "partial_sum" in plan
    pushed_filters = re.search(r"PushedFilters: .*", plan).group()
    assert all(
        predicate in pushed_filters
        for predicate in ("In(shard", "EqualTo(property,1)", "IsNotNull(value)")
    )
    assert "measured_at" not in plan


def test_promoted_store_scan_prunes_partitions_and_json_column(
    spark, awkward_dir, tmp_path
):
    DocumentStore(spark, str(tmp_path)).append(
        read_table(spark, awkward_dir, "stored_documents")
    )
    plan = explain_plan(
        energy.aggregate_plug_totals(
            read_shards(spark, str(tmp_path), "readings_shard1")
        )
    )
    assert re.search(r"PartitionFilters: .*readings_shard1", plan)
    assert "doc" not in re.search(r"ReadSchema: .*", plan).group()


@pytest.mark.parametrize(
    "name",
    [
        "infer_sensor_types",
        "bulk_receipts",
        "type_plug_documents",
        "preview_documents",
        "energy_from_documents",
        "latest_document_per_source",
    ],
)
def test_json_is_parsed_once_without_python_udfs(query_plan, name):
    plan = query_plan(name)
    assert plan.count("parseJson") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name",
    [
        "daily_energy_with_resets",
        "time_weighted_load",
        "plug_reporting_gaps",
        "plug_usage_sessions",
        "resample_plug_load",
        "stuck_sensor_runs",
        "lost_offset_ranges",
    ],
)
def test_windows_split_each_series_into_subpartitions(query_plan, name):
    windows = re.findall(
        r"windowspecdefinition\((.*?)specifiedwindowframe", query_plan(name)
    )
    assert windows
    assert all("_slice" in window or "_lane" in window for window in windows)


def test_latest_documents_pushes_down_doc_id_filter(query_plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(doc_id", query_plan("latest_documents")
    )


def test_top_plugs_applies_window_group_limit_before_shuffle(query_plan):
    assert count_plan_nodes(query_plan("top_plugs_per_house"), "WindowGroupLimit") == 2


def test_normalize_reparses_json_only_to_merge_lineage_or_deduplicate_keys(query_plan):
    plan = query_plan("normalize_messages")
    assert plan.count("parseJson") - plan.count("parseJson(regexp_replace") == 1
    assert "Python" not in plan and count_plan_nodes(plan, "Exchange") == 0


def test_ingest_codegen_methods_stay_within_jit_size_limit(
    spark, awkward_dir, tmp_path, monkeypatch
):
    conf_key = "spark.sql.codegen.hugeMethodLimit"
    method_sizes = []

    def record_method_sizes(store, df, batch):
        sizes = map(
            int, re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen"))
        )
        method_sizes.extend(
            size for size in sizes if size <= int(df.sparkSession.conf.get(conf_key))
        )

    monkeypatch.setattr(DocumentStore, "append", record_method_sizes)
    sink = IngestSink.at(spark, str(tmp_path / "store"), str(tmp_path / "rejects"))
    sink.write(read_table(spark, awkward_dir, "broker_messages"))
    assert 0 < max(method_sizes) <= 8000
    assert spark.conf.get(conf_key, None) is None


def test_find_invalid_lines_applies_regex_prefilter_before_parsing(spark, awkward_dir):
    plan = explain_plan(
        find_invalid_lines(read_table(spark, awkward_dir, "plug_lines"))
    )
    assert plan.index("NOT RLIKE(line_text") < plan.index("split(line_text")


@pytest.mark.parametrize(
    "name",
    [
        "daily_energy_with_resets",
        "time_weighted_load",
        "plug_reporting_gaps",
        "resample_plug_load",
        "lost_offset_ranges",
    ],
)
def test_lag_and_lead_queries_use_one_scan_and_two_full_shuffles(
    spark, sample_dir, name
):
    metrics = collect_shuffle_metrics(all_queries()[name](spark, sample_dir))
    shuffle_row_counts = [
        row_count for node, row_count in metrics if node == "Exchange"
    ]
    assert (
        sum(row_count > max(shuffle_row_counts) / 4 for row_count in shuffle_row_counts)
        == 2
    )
    assert sum(node.startswith("Scan") for node, _ in metrics) == 1
