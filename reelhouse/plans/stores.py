"""Stored catalogues built from an input folder, kept below ``spark.checkpoint.dir``.

Reports read the stored tables the way a dashboard would: the catalogue is built once per set of
inputs (keyed by the inputs' files, their sizes and modification times) and reused by every report
over the same inputs. A job that builds or changes a catalogue runs whenever it is called, in a store
of its own, so the one that reports read stays as built.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelhouse.sources.store import CatalogStore
from reelhouse.sources.tables import table_path
from reelhouse.session import input_fingerprint, list_dirs, made_path, path_exists, shared_path, write_text

_BUILT = "_BUILT"
_known_built: set[str] = set()


def prepared_store(
    spark: SparkSession,
    folder: str,
    inputs: list[str],
    variant: str,
    prepare: Callable[[CatalogStore], None],
) -> CatalogStore:
    """The store for ``variant`` over ``inputs`` of ``folder``, running ``prepare`` once."""
    paths = [table_path(folder, name) for name in inputs]
    key = f"{variant}-{input_fingerprint(spark, paths)}"
    root = shared_path(spark, "reelhouse", "catalogs", key)
    store = CatalogStore(spark, root)
    marker = f"{root}/{_BUILT}"
    if root in _known_built or path_exists(spark, marker):
        _known_built.add(root)
        return store
    prepare(store)
    write_text(spark, marker, variant)
    _known_built.add(root)
    return store


def prepared_table(
    spark: SparkSession, folder: str, inputs: list[str], name: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """The table ``build()`` computes from ``inputs`` of ``folder``, written once and read back.

    Like the stored catalogue, an intermediate table that many reports start from (the cleaned
    titles, for one) is computed once per version of its inputs, below ``spark.checkpoint.dir``;
    later readers scan the written files instead of re-running the job.
    """
    paths = [table_path(folder, n) for n in inputs]
    base = shared_path(spark, "reelhouse", "tables", f"{name}-{input_fingerprint(spark, paths)}")

    def finished() -> list[str]:
        return [d for d in sorted(list_dirs(spark, base)) if path_exists(spark, f"{base}/{d}/_SUCCESS")]

    # Each attempt has a folder of its own, so one that was stopped never blocks the next.
    if not finished():
        build().write.parquet(f"{base}/{uuid.uuid4().hex}")
    return spark.read.parquet(f"{base}/{finished()[0]}")


def job_store(spark: SparkSession, variant: str) -> CatalogStore:
    """A new, empty store for one run of a job; ``session.remove_staged`` deletes it."""
    return CatalogStore(spark, made_path(spark, "reelhouse", "jobs", variant))
