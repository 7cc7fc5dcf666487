"""Appending report rows to a relational table over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame


def append_to_table(
    rows: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 10_000,
    max_connections: int | None = None,
) -> None:
    """Append ``rows`` to ``table`` at ``url`` with caller-supplied connection settings.

    Every run appends: running twice writes the rows twice.  ``max_connections``
    caps the number of concurrent writers (partitions) so a large job does not
    open one connection per task against a small database.
    """
    if not url or not table:
        raise ValueError("a database URL and a target table name are required")
    out = rows
    if max_connections is not None:
        out = rows.coalesce(max_connections)
    writer = out.write.mode("append").option("batchsize", str(batch_size))
    writer.jdbc(url=url, table=table, properties=dict(properties or {}))
