"""The stored catalogue: ``titles``, ``platforms``, ``genre_map`` and ``title_rejects``.

Each table is split into parts by a hash of its key. A small version file names the folders that hold
each part's rows, so an update writes only the parts that its keys fall into::

    <root>/titles/_versions/000007          which folders make up the table now
    <root>/titles/<write>/_part=3/*.parquet

A write never touches files that a version names. It adds folders and then the next version, so readers see
all of it or nothing, and what a stopped write leaves is never read. One writer at a time is assumed.

``spark.reelhouse.parts`` sets the number of parts of new tables (8 unless set). Updates of few keys cost
least with parts of about a gigabyte.

A table with a ``current`` rule takes batches by :meth:`CatalogStore.merge`: their rows are added to the parts,
and whoever reads the table sees each key's current row alone. A part is rewritten only when the rows added
since it was last rewritten outgrow the others, so all batches of a load together write a few times their own
size, however many they are.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas
from reelhouse.session import list_dirs, list_files, path_exists, path_size, publish_text, read_text, remove_path

# Folders that a version of another store names too; they outlive their replacement.
_shared: set[str] = set()


class CatalogStore:
    def __init__(
        self, spark: SparkSession, root: str, tables: dict | None = None, key: Sequence[str] = ("imdb_id",),
        parts: int | None = None, current: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        """``current`` names, for tables that batches are merged into, what keeps one row of each key."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = dict(tables or schemas.STORED_TABLES)
        self.key = list(key)
        self.parts = parts or int(spark.conf.get("spark.reelhouse.parts", "8"))
        self.current = dict(current or {})
        self._written: dict[str, set[str]] = {}
        self._sizes: dict[str, int] = {}

    # ---- versions ------------------------------------------------------------------------------

    def _versions(self, name: str) -> list[str]:
        folder = f"{self.root}/{name}/_versions"
        return [f"{folder}/{v}" for v in sorted(list_files(self.spark, folder)) if v.isdigit()]

    def _version(self, name: str) -> dict:
        """The table's number of ``parts``, and the ``folders`` of each part that has rows."""
        versions = self._versions(name)
        if not versions:
            raise FileNotFoundError(f"table {name} does not exist in {self.root}")
        return json.loads(read_text(self.spark, versions[-1]))

    def _commit(self, name: str, parts: int, folders: dict[str, list[str]]) -> None:
        versions = self._versions(name)
        number = int(versions[-1].rsplit("/", 1)[1]) + 1 if versions else 0
        publish_text(self.spark, f"{self.root}/{name}/_versions/{number:06d}", json.dumps({"parts": parts, "folders": folders}))

    def _part(self, parts: int) -> Column:
        return F.pmod(F.hash(*self.key), F.lit(parts))

    def _write(self, name: str, df: DataFrame, parts: int) -> dict[str, list[str]]:
        """Write rows below a new folder and return the folders by part."""
        folder = f"{self.root}/{name}/{uuid.uuid4().hex}"
        rows = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in self.tables[name].fields])
        # Rebalancing gathers a part's rows in few files, but splits a part that one hot key makes too large.
        rows.withColumn("_part", self._part(parts)).hint("rebalance", F.col("_part")).write.partitionBy("_part").parquet(folder)
        found = {d.split("=")[1]: [f"{folder}/{d}"] for d in list_dirs(self.spark, folder) if d.startswith("_part=")}
        self._written.setdefault(name, set()).update(f for fs in found.values() for f in fs)
        return found

    # ---- tables --------------------------------------------------------------------------------

    def exists(self, name: str) -> bool:
        return bool(self._versions(name))

    def create_tables_if_absent(self) -> None:
        """Create every table that does not exist, empty."""
        for name in self.tables:
            if not self.exists(name):
                self._commit(name, self.parts, {})

    def _read(self, name: str, folders: dict[str, list[str]]) -> DataFrame:
        paths = [f for fs in folders.values() for f in fs]
        schema = self.tables[name]
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _touched(self, version: dict, keys: DataFrame) -> set[str]:
        """The parts that ``keys`` fall into: at most as many as the table has."""
        return {str(r[0]) for r in keys.select(self._part(version["parts"])).distinct().collect()}

    def read(self, name: str, keys: DataFrame | None = None) -> DataFrame:
        """A stored table as it is now; with ``keys``, only the parts that hold rows with these keys."""
        version = self._version(name)
        folders = version["folders"]
        if keys is not None:
            touched = self._touched(version, keys)
            folders = {p: f for p, f in folders.items() if p in touched}
        rows = self._read(name, folders)
        return self.current[name](rows) if name in self.current and any(len(f) > 1 for f in folders.values()) else rows

    def append(self, name: str, df: DataFrame) -> None:
        """Add rows (columns are matched by name)."""
        version = self._version(name)
        folders = version["folders"]
        for part, new in self._write(name, df, version["parts"]).items():
            folders[part] = [*folders.get(part, []), *new]
        self._commit(name, version["parts"], folders)

    def _outgrown(self, folders: list[str]) -> bool:
        """Whether a part's added folders hold at least as much as its first one."""
        for f in folders:
            if f not in self._sizes:
                self._sizes[f] = path_size(self.spark, f)
        return len(folders) > 1 and 2 * self._sizes[folders[0]] <= sum(self._sizes[f] for f in folders)

    def merge(self, name: str, df: DataFrame) -> None:
        """Bring the table's keys up to date with ``df``, by the table's ``current`` rule.

        Merging the same rows again changes nothing.
        """
        version = self._version(name)
        due = {p: f for p, f in version["folders"].items() if self._outgrown(f)}
        rows = self._read(name, due).unionByName(df) if due else df
        folders = {p: f for p, f in version["folders"].items() if p not in due}
        for part, new in self._write(name, self.current[name](rows), version["parts"]).items():
            folders[part] = [*folders.get(part, []), *new]
        self._commit(name, version["parts"], folders)

    def replace(self, name: str, df: DataFrame) -> None:
        """Make ``df``, which may read the table itself, the table's only rows."""
        parts = self._version(name)["parts"] if self.exists(name) else self.parts
        self._commit(name, parts, self._write(name, df, parts))

    def update(self, name: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame]) -> None:
        """Rewrite the parts that ``keys`` fall into, as ``change`` makes them from their present rows.

        ``change`` may add, alter and drop rows with these keys; it must not invent other keys.
        """
        version = self._version(name)
        touched = self._touched(version, keys)
        present = {p: f for p, f in version["folders"].items() if p in touched}
        written = self._write(name, change(self._read(name, present)), version["parts"])
        if not touched.issuperset(written):
            raise ValueError(f"the update of {name} made rows for keys that it did not name")
        others = {p: f for p, f in version["folders"].items() if p not in touched}
        self._commit(name, version["parts"], others | written)

    def summary(self, name: str, label: str, summarise: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """What ``summarise`` makes of each of the table's folders, kept beside the table under ``label``.

        Rows are never added to a folder, so a summary stays true for as long as its folder is part of the
        table, and only folders that are new since the last call are read. ``summarise`` gets the rows with the
        column ``_unit``, which names their folder, and groups by it; whoever reads the result adds the units
        up. As all rows of a key arrive together, this also holds for numbers of distinct keys.
        """
        own = f"{self.root}/{name}"
        unit = {f: f"{f.rsplit('/', 2)[1]}-{f.rsplit('=', 1)[1]}" for fs in self._version(name)["folders"].values() for f in fs}

        def covered() -> dict[str, list[str]]:
            # A folder that another store wrote may have its summary there.
            bases = [f"{table}/_summaries/{label}" for table in {own, *(f.rsplit("/", 2)[0] for f in unit)}]
            writes = [f"{b}/{w}" for b in bases for w in list_dirs(self.spark, b) if path_exists(self.spark, f"{b}/{w}/_units")]
            return {w: json.loads(read_text(self.spark, f"{w}/_units")) for w in writes}

        known = {u for units in covered().values() for u in units}
        missing = [f for f, u in unit.items() if u not in known]
        of_file = [F.regexp_extract("_metadata.file_path", r"([0-9a-f]{32})/_part=([0-9]+)/[^/]*$", i) for i in (1, 2)]
        if missing:
            folder = f"{own}/_summaries/{label}/{uuid.uuid4().hex}"
            rows = self._read(name, {"": missing}).withColumn("_unit", F.concat_ws("-", *of_file))
            summarise(rows).write.parquet(folder)
            publish_text(self.spark, f"{folder}/_units", json.dumps([unit[f] for f in missing]))
        wanted = set(unit.values())
        writes = [w for w, units in covered().items() if wanted.intersection(units)]
        if not writes:
            return summarise(self._read(name, {}).withColumn("_unit", F.lit("")))
        return self.spark.read.parquet(*writes).where(F.col("_unit").isin(sorted(wanted)))

    def copy_into(self, target: CatalogStore) -> None:
        """Give ``target`` the tables it lacks, as they are now, without copying any rows.

        Both stores then name the same folders, which neither changes, so each goes its own way from here.
        """
        for name in self.tables:
            if self.exists(name) and not target.exists(name):
                version = self._version(name)
                _shared.update(f for fs in version["folders"].values() for f in fs)
                target._commit(name, version["parts"], version["folders"])

    def remove_replaced(self, keep: int = 2) -> int:
        """Delete folders that none of a table's last ``keep`` versions names; returns their number.

        A reader is safe until ``keep`` further writes have replaced what it reads. Only folders that this
        object has written are deleted, and none that a copy of the store still names.
        """
        removed = 0
        for name, written in self._written.items():
            recent = [json.loads(read_text(self.spark, v)) for v in self._versions(name)[-keep:]]
            named = {f for v in recent for fs in v["folders"].values() for f in fs}
            for folder in written - named - _shared:
                removed += remove_path(self.spark, folder)
                written.discard(folder)
        return removed


def create_catalog_tables(spark: SparkSession, root: str) -> CatalogStore:
    """Create the catalogue tables under ``root`` if they are absent, and return the store."""
    store = CatalogStore(spark, root)
    store.create_tables_if_absent()
    return store
