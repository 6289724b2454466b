"""Writing (field, value) pairs into one key-value hash."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

PIPELINE = 500


def write_hash(
    pairs: DataFrame,
    hash_name: str,
    client_factory: Callable[[], object],
    field_col: str = "field",
    value_col: str = "value",
    pipeline: int = PIPELINE,
) -> None:
    """HSET every pair into ``hash_name``, ``pipeline`` fields per round trip.

    ``client_factory`` runs once per task and returns a client with
    ``hset(name, mapping=dict)``. Give it one row per field (the latest
    value): writing the same field twice in one call keeps the last.
    """

    def send(rows) -> None:
        client = client_factory()
        chunk: dict[str, str] = {}
        for r in rows:
            chunk[r[field_col]] = r[value_col]
            if len(chunk) >= pipeline:
                client.hset(hash_name, mapping=chunk)
                chunk = {}
        if chunk:
            client.hset(hash_name, mapping=chunk)

    pairs.select(field_col, value_col).foreachPartition(send)


def redis_client_factory(host: str, port: int = 6379, password: str | None = None) -> Callable[[], object]:
    """A factory for a Redis client; the client library is imported on the executor."""

    def make():
        import redis

        return redis.Redis(host=host, port=port, password=password)

    return make
