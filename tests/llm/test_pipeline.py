"""Test the corpus pipeline stage by stage and end to end."""

import corpus_pipeline
from plugtide.llm import bpe
from plugtide.scratch import materialize
from tests.llm.corpora import SCHEMAS, generate_text
from tests.support import assert_same_rows, collect_rows, write_rows


def test_each_stage_removes_expected_content(spark, frame, tmp_path):
    benchmark_text = generate_text("item", 20)
    # The email address is fictitious.
    pii_text = f"{generate_text('private', 100)} jo [at] example [dot] com"
    rows = [(n, generate_text(n, 100)) for n in range(20)] + [
        (5, generate_text(5, 100)),
        (None, generate_text("anonymous", 100)),
    ]
    rows += [
        (20, None),
        (21, generate_text(21, 100).upper()),
        (22, generate_text(3, 100)),
        (23, f"{generate_text(23, 99)} {benchmark_text}"),
    ]
    rows += [(24, pii_text)]
    write_rows(
        tmp_path / "benchmark.parquet", [(1, benchmark_text)], SCHEMAS["benchmark"]
    )
    schema = (
        SCHEMAS["documents"]
        + ", kept string, fingerprint string, pii_spans string, token_ids string"
    )
    documents_df = frame(
        [(*row, "en", None, len(row[1] or ""), "a", "b", "c", "d") for row in rows],
        schema,
    )

    expected_ids = [doc_id for doc_id, _ in rows]
    for (_, stage), dropped_ids in zip(
        corpus_pipeline.STAGES, ([20, 21], [5, 22], [23], [])
    ):
        result_df = materialize(stage(spark, documents_df, str(tmp_path)))
        for doc_id in dropped_ids:
            expected_ids.remove(doc_id)
        assert result_df.schema == documents_df.schema
        assert_same_rows(
            result_df.select("doc_id"), [(doc_id,) for doc_id in expected_ids]
        )
        documents_df = result_df

    redacted = f"{generate_text('private', 100)} [EMAIL]"
    assert collect_rows(
        documents_df.filter("doc_id = 24").select("text", "n_chars")
    ) == [(redacted, len(redacted))]
    tokens_df = corpus_pipeline.tokenize(spark, documents_df, str(tmp_path))
    decoded_df = (
        bpe.Tokenizer(spark).decode(tokens_df).selectExpr("doc_id", "string(decoded)")
    )
    assert_same_rows(decoded_df, documents_df.select("doc_id", "text"))


def test_pipeline_end_to_end(spark, corpus_dir, empty_corpus_dir):
    rows = collect_rows(corpus_pipeline.run(spark, corpus_dir))
    assert bool(rows) == (corpus_dir != empty_corpus_dir)
    assert len({doc_id for doc_id, *_ in rows}) == len(rows)
    assert all(
        round_trips and len(token_ids) == n_tokens >= 50
        for _, token_ids, n_tokens, round_trips in rows
    )
