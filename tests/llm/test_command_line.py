"""CLI tests for the corpus jobs, including chaining one job's output into the next."""

from plugtide.llm.__main__ import main
from tests.support import read_table_rows


def test_jobs_can_be_chained(spark, odd_corpus_dir, tmp_path):
    main(["redact", odd_corpus_dir, f"{tmp_path}/redacted/documents.parquet"])
    main(["cut-passages", f"{tmp_path}/redacted", f"{tmp_path}/cut/documents.parquet"])
    main(["tokenize", f"{tmp_path}/cut", f"{tmp_path}/tokens"])
    assert (
        spark.read.parquet(f"{tmp_path}/cut/documents.parquet")
        .filter("contains(text, '[EMAIL]')")
        .count()
        == 1
    )
    tokens = spark.read.parquet(f"{tmp_path}/tokens")
    assert "token_ids" in tokens.columns and tokens.count() == len(
        read_table_rows(odd_corpus_dir, "documents")
    )


def test_archive_job_writes_warc_files_and_index(spark, odd_corpus_dir, tmp_path):
    main(
        [
            "archive",
            odd_corpus_dir,
            f"{tmp_path}/an archive",
            "--fetched-at",
            "timestamp_seconds(0)",
        ]
    )
    index = spark.read.parquet(f"{tmp_path}/an archive/index").filter(
        "timestamp = '19700101000000'"
    )
    assert index.count() == len(read_table_rows(odd_corpus_dir, "pages"))
    assert list(tmp_path.glob("an archive/*.warc.gz"))
