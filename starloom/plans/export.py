"""Export of the finished star tables to a relational database over JDBC."""

from __future__ import annotations

from starloom.plans.storage import Warehouse
from starloom.spec import TABLES


def export_star(warehouse: Warehouse, url: str, properties: dict | None = None,
                mode: str = "overwrite", table_prefix: str = "", partitions: int | None = None) -> list[str]:
    """Write each current star table to ``url`` with ``DataFrame.write.jdbc``.

    Dimensions go first and the fact last, so a reader never finds a fact
    whose dimension rows are missing. ``partitions`` bounds the number of
    parallel connections. Returns the table names written.
    """
    written = []
    for table in TABLES:
        df = warehouse.current(table)
        if partitions:
            df = df.coalesce(partitions)
        df.write.jdbc(url, f"{table_prefix}{table}", mode=mode, properties=properties or {})
        written.append(f"{table_prefix}{table}")
    return written
