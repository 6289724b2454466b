"""Bulk indexing of JSON documents into a search index service.

Documents are spread over ``writers`` tasks; each task sends requests of at
most ``bulk_size`` actions and one more for its remainder. An item the
service rejects fails the task, and with it the batch.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BULK_SIZE = 40
WRITERS = 5


def action_line(index: Column, doc_id: Column | None = None, mapping_type: str | None = None) -> Column:
    """The bulk action line: ``{"index":{"_index":...,"_type":...,"_id":...}}``; id and type optional."""
    members = [index.alias("_index")]
    if mapping_type:
        members.append(F.lit(mapping_type).alias("_type"))
    if doc_id is not None:
        members.append(doc_id.alias("_id"))
    return F.to_json(F.struct(F.struct(*members).alias("index")))


def _chunk(bulk_size: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        writer = TaskContext.get().partitionId()
        pending: list[str] = []
        request = 0
        out = []

        def flush(lines: list[str]) -> None:
            nonlocal request
            out.append((writer, request, len(lines) // 2, "\n".join(lines) + "\n"))
            request += 1

        for pdf in batches:
            for a, d in zip(pdf["action"], pdf["document"]):
                pending += [a, d]
                if len(pending) == 2 * bulk_size:
                    flush(pending)
                    pending = []
            if out:
                yield pd.DataFrame(out, columns=["writer", "request", "actions", "body"])
                out = []
        if pending:
            flush(pending)
        if out:
            yield pd.DataFrame(out, columns=["writer", "request", "actions", "body"])

    return chunks


def bulk_requests(
    docs: DataFrame,
    index_col: str = "index",
    document_col: str = "document",
    order_by: tuple[str, ...] = ("partition", "offset"),
    id_col: str | None = None,
    bulk_size: int = BULK_SIZE,
    writers: int = WRITERS,
    mapping_type: str | None = None,
) -> DataFrame:
    """The requests a bulk writer sends: (writer, request, actions, body as NDJSON).

    Rows go to writers by a hash of ``order_by`` and are sent in that order,
    so the requests are the same on every run. Index services up to version 6 need a ``mapping_type``.
    """
    action = action_line(F.col(index_col), F.col(id_col) if id_col else None, mapping_type)
    prepared = (
        docs.select(*order_by, action.alias("action"), F.col(document_col).alias("document"))
        .repartition(writers, *order_by)
        .sortWithinPartitions(*order_by)
        .select("action", "document")
    )
    return prepared.mapInPandas(_chunk(bulk_size), "writer int, request long, actions int, body string")


def http_bulk_sender(hosts: list[str], timeout: float = 60.0) -> Callable[[str], None]:
    """Send one NDJSON body to ``<host>/_bulk``; raise when the service rejects any item."""

    def send(body: str) -> None:
        import urllib.request

        last_error: Exception | None = None
        for host in hosts:
            req = urllib.request.Request(
                host.rstrip("/") + "/_bulk", data=body.encode("utf-8"), headers={"Content-Type": "application/x-ndjson"}
            )
            try:
                with urllib.request.urlopen(req, timeout=timeout) as resp:
                    reply = json.loads(resp.read().decode("utf-8"))
            except OSError as e:  # try the next host
                last_error = e
                continue
            if reply.get("errors"):
                raise RuntimeError(f"bulk request rejected items: {json.dumps(reply)[:2000]}")
            return
        raise RuntimeError(f"no index host accepted the request: {last_error}")

    return send


def write_index(
    docs: DataFrame,
    sender_factory: Callable[[], Callable[[str], None]],
    index_col: str = "index",
    document_col: str = "document",
    order_by: tuple[str, ...] = ("partition", "offset"),
    id_col: str | None = None,
    bulk_size: int = BULK_SIZE,
    writers: int = WRITERS,
    mapping_type: str | None = None,
) -> None:
    """Send every document in bulk requests from ``writers`` tasks.

    ``sender_factory`` runs once per task and returns the function that sends
    one request body. Without ``id_col`` a re-run duplicates documents; with
    it, repeats overwrite.
    """
    requests = bulk_requests(docs, index_col, document_col, order_by, id_col, bulk_size, writers, mapping_type)

    def send_all(rows) -> None:
        send = sender_factory()
        for r in rows:
            send(r["body"])

    requests.foreachPartition(send_all)
