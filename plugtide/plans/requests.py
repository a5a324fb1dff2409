"""Jobs that store the documents clients sent to the ingest service."""

import logging
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from plugtide.operators.intake import (
    bulk_requests_to_documents,
    single_requests_to_documents,
    find_rejected_content,
)
from plugtide.operators.shards import DEFAULT_SHARDS
from plugtide.sources.store import Store
from plugtide.sources.tables import BatchId, VersionedTable

log = logging.getLogger(__name__)


class InsertResult(NamedTuple):
    """The inserted documents, each with its request, id and shard, and their count."""

    documents: DataFrame
    inserted: int


def ingest_requests(
    requests: DataFrame,
    store: Store,
    quarantine_path: str,
    shards: Sequence[str] = DEFAULT_SHARDS,
    load_id: str | None = None,
) -> None:
    """Ingest single and bulk requests, and quarantine rejected content. Idempotent if ``load_id`` is set."""
    first_batch, second_batch = (
        BatchId(load_id, step) if load_id else None for step in range(2)
    )
    quarantine_content(requests, quarantine_path, first_batch)
    ingest_single(requests, store, shards, first_batch)
    ingest_bulk(requests, store, shards, second_batch)


def quarantine_content(
    requests: DataFrame, path: str, batch: BatchId | None = None
) -> DataFrame:
    """Append rejected request bodies and bulk items to the quarantine table, and return them."""
    rejected = find_rejected_content(requests)
    quarantined = VersionedTable(requests.sparkSession, path, rejected.schema).append(
        rejected, batch
    )
    if count := quarantined.count():
        log.warning("Kept %d bodies and items that cannot be stored in %s", count, path)
    return quarantined


def ingest_single(
    requests: DataFrame,
    store: Store,
    shards: Sequence[str] = DEFAULT_SHARDS,
    batch: BatchId | None = None,
) -> InsertResult:
    """Store one document per single-document request. Idempotent if ``batch`` is set."""
    return _insert(single_requests_to_documents(requests, shards), store, batch)


def ingest_bulk(
    requests: DataFrame,
    store: Store,
    shards: Sequence[str] = DEFAULT_SHARDS,
    batch: BatchId | None = None,
) -> InsertResult:
    """Store the JSON objects from each bulk request. Idempotent if ``batch`` is set."""
    return _insert(bulk_requests_to_documents(requests, shards), store, batch)


def _insert(documents: DataFrame, store: Store, batch: BatchId | None) -> InsertResult:
    written = store.append(documents, batch)
    result = InsertResult(written, written.count())
    log.info("Inserted %d documents", result.inserted)
    return result
