"""Loading the stored catalogue into an outside relational database over JDBC."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelhouse.sources.store import CatalogStore

STORED = ("titles", "platforms", "genre_map")


def export_table(df: DataFrame, url: str, table: str, properties: dict[str, str], batchsize: int = 500) -> None:
    """Append ``df`` to ``table`` over JDBC in batches of ``batchsize`` rows per insert."""
    opts = dict(properties)
    opts["batchsize"] = str(batchsize)
    df.write.mode("append").jdbc(url, table, properties=opts)


def export_to_database(store: CatalogStore, url: str, properties: dict[str, str], batchsize: int = 500) -> None:
    """Load the stored titles, platforms and genre_map tables into the database at ``url``.

    Needs the database's JDBC driver on the Spark classpath. ``created_at`` values are written
    as stored.
    """
    for name in STORED:
        export_table(store.read(name), url, name, properties, batchsize)
