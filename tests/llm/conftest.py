"""Corpus fixtures for the text operator tests."""

import pytest

from plugtide.llm.parcels import GROUP_RECORDS_SETTING
from plugtide.session import overridden
from tests.llm import corpora
from tests.support import write_rows


def _write_dataset(folder, tables: dict) -> str:
    for name, schema in corpora.SCHEMAS.items():
        write_rows(folder / f"{name}.parquet", tables.get(name, []), schema)
    return str(folder)


@pytest.fixture(scope="session")
def odd_corpus_dir(tmp_path_factory) -> str:
    return _write_dataset(
        tmp_path_factory.mktemp("odd-corpus"), corpora.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus_dir(tmp_path_factory) -> str:
    return _write_dataset(tmp_path_factory.mktemp("empty-corpus"), {})


@pytest.fixture(params=["sample_dir", "odd_corpus_dir", "empty_corpus_dir"])
def corpus_dir(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def texts(frame):
    """Return a factory for (doc_id, text) DataFrames with extra columns that collide with operator columns."""

    def make_documents_df(rows):
        extra_ddl = ", ".join(
            f"{name} string" for name in corpora.CONFLICTING_COLUMN_NAMES
        )
        return frame(
            [(*row, *corpora.CONFLICTING_COLUMN_NAMES) for row in rows],
            f"doc_id bigint, text string, {extra_ddl}",
        )

    return make_documents_df


@pytest.fixture
def tiny_groups(spark):
    """Lower the group size so that a few documents span many blocks and shards."""
    with overridden(spark, {GROUP_RECORDS_SETTING: "400"}):
        yield
