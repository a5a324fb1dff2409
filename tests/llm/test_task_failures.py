"""Test that results are unchanged when a task fails partway through and is retried."""

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from plugtide.llm import decontamination, katz, simhash, warc
from plugtide.llm.substring_dedup import remove_repeated_windows
from plugtide.llm.suffix_dedup import remove_repeated_passages
from plugtide.scratch import new_scratch_path
from plugtide.session import overridden
from tests.llm.corpora import generate_text
from tests.support import assert_same_rows, collect_rows


def with_failing_tasks(df, failure_marker):
    """Return the same rows, but fail each task's first attempt on its fourth batch."""

    def fail_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 3 and TaskContext.get().attemptNumber() == 0:
                failure_marker.touch()
                raise OSError("made up for the test")
            yield batch

    return df.mapInArrow(fail_first_attempt, df.schema)


def scores(documents):
    return katz.score_documents(
        documents,
        katz.train_model(documents, new_scratch_path(documents.sparkSession, "model")),
    )


def archived(documents):
    archive_dir = new_scratch_path(documents.sparkSession, "archives")
    pages_df = documents.selectExpr(
        "doc_id AS page_id", "'https://example.com/' AS url", "text AS html"
    )
    warc.write_archives(
        pages_df,
        archive_dir,
        F.timestamp_seconds(F.lit(0)),
        min_revisit_bytes=1,
        archive_bytes=1,
    )
    return warc.read_records(documents.sparkSession, archive_dir).drop("archive")


def contamination(documents):
    benchmark_df = documents.sparkSession.range(1).select(
        F.col("id").alias("item_id"), F.lit(generate_text(3, 80)).alias("text")
    )
    return decontamination.find_contamination(documents, benchmark_df).select(
        "doc_id", "n_hit", "contaminated"
    )


@pytest.mark.parametrize(
    "job",
    [
        scores,
        archived,
        contamination,
        simhash.near_duplicate_groups,
        remove_repeated_windows,
        remove_repeated_passages,
    ],
)
def test_task_retry_does_not_drop_or_duplicate_rows(spark, frame, tmp_path, job):
    if "," not in spark.sparkContext.master:
        pytest.skip("This session gives a failed task no second attempt")
    documents = frame(
        [(n, generate_text(n % 17, 80)) for n in range(30)],
        "doc_id bigint, text string",
    )
    expected = collect_rows(job(documents).drop("removed"))
    failure_marker = tmp_path / "failed"
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "5"}):
        assert_same_rows(
            job(with_failing_tasks(documents, failure_marker)).drop("removed"), expected
        )
    assert failure_marker.exists() and len(expected) == 30
