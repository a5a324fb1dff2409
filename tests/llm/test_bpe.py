"""Tests for the DuckDB tokenizer: parity with tiktoken and encode/decode round trips."""

import base64
import os
import random
from pathlib import Path

import pytest
import tiktoken

from plugtide.llm import bpe, queries
from tests.llm.corpora import generate_text, sha256
from tests.support import assert_same_rows, read_table_rows


def make_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def encoding():
    lines = Path(os.environ["TOKENIZER_DIR"], bpe.RANK_FILE).read_bytes().splitlines()
    return make_tiktoken_encoding(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


def write_ranks(path, tokens) -> str:
    path.write_bytes(
        b"".join(
            b"%s %d\n" % (base64.b64encode(token), rank)
            for rank, token in enumerate(tokens)
        )
    )
    return str(path)


def assert_round_trip(tokenizer, documents, rows, encoding):
    decoded = tokenizer.decode(tokenizer.encode(documents))
    assert decoded.columns == [*documents.columns, "token_ids", "decoded"]
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in rows
    ]
    assert_same_rows(decoded.select("doc_id", "token_ids", "decoded"), expected)


def test_token_ids_match_tiktoken(spark, corpus_dir, encoding):
    expected = []
    for doc_id, text, *_ in read_table_rows(corpus_dir, "documents"):
        token_ids = encoding.encode_ordinary(text or "")
        expected.append(
            (
                doc_id,
                len(token_ids),
                sha256(",".join(map(str, token_ids))),
                sha256(text or ""),
            )
        )
    assert_same_rows(queries.byte_bpe_round_trip(spark, corpus_dir), expected)


def test_round_trip_with_long_words_and_edge_case_rows(spark, texts, encoding):
    rng = random.Random(2)
    alphabets = ("etaoin", "ab", "01", " \n", "=-", "日本語の", "😀👍")
    rows = [
        (n, "".join(rng.choices(alphabet, k=5000)))
        for n, alphabet in enumerate(alphabets)
    ]
    rows += [
        (None, "b" + "a" * 50_001),
        (None, None),
        (9, " " + "=" * 999),
        (9, " " + "=" * 999),
    ]
    rows += [(10, " ".join(f"a{chr(code_point)}1" for code_point in range(0x530)))]
    assert_round_trip(bpe.Tokenizer(spark), texts(rows), rows, encoding)


def test_round_trip_with_arbitrary_rank_order_and_cache_overflow(
    spark, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(bpe, "_MEMO_WORDS", 20)
    monkeypatch.setattr(bpe, "_BATCH_BYTES", 4000)
    rng = random.Random(3)
    tokens = list(
        dict.fromkeys(bytes(rng.choices(b"ab", k=rng.randint(2, 5))) for _ in range(40))
    )
    tokens += [bytes([byte]) for byte in range(256)]
    words = [
        "".join(rng.choices("ab", k=rng.choice([3, 4, 5, 9, 200]))) for _ in range(100)
    ]
    rows = [
        (n, ",".join(rng.choices(words, k=20)) + generate_text(n, 5)) for n in range(30)
    ]
    tokenizer = bpe.Tokenizer(spark, write_ranks(tmp_path / "ranks", tokens))
    encoding = make_tiktoken_encoding(
        {token: rank for rank, token in enumerate(tokens)}
    )
    assert_round_trip(tokenizer, texts(rows), rows, encoding)


def test_unknown_ids_decode_to_null(spark, encoding):
    known_id = encoding.encode_ordinary("hi")[0]
    ids_df = spark.sql(
        f"VALUES array({known_id}), array({known_id}, -1), array(NULL), array(), NULL AS t(token_ids)"
    )
    decoded = bpe.Tokenizer(spark).decode(ids_df).select("decoded")
    assert_same_rows(decoded, [(b"hi",), (None,), (None,), (b"",), (b"",)])


def test_rejects_vocabulary_missing_single_byte_tokens(spark, tmp_path):
    with pytest.raises(ValueError, match="every single byte"):
        bpe.Tokenizer(spark, write_ranks(tmp_path / "ranks", [b"a", b"b"]))
