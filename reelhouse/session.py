"""Session settings the jobs rely on, and the shared folder they write into."""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings a catalogue job expects; cluster defaults are left alone when already set.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs assume (UTC session time zone, adaptive execution)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their stored tables, staged results and streaming checkpoints below it, so every
    executor can read them back after a failure. Raises when the setting is absent.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return configured.rstrip("/")


def shared_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder."""
    return "/".join([checkpoint_dir(spark), *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below the shared checkpoint folder (one per call)."""
    return shared_path(spark, *parts, uuid.uuid4().hex)


def _fs_for(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    fs, hpath = _fs_for(spark, path)
    return bool(fs.exists(hpath))


def path_size(spark: SparkSession, path: str) -> int:
    """The bytes that a file, or all files below a folder, take."""
    fs, hpath = _fs_for(spark, path)
    return fs.getContentSummary(hpath).getLength()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker file (overwriting) on any Hadoop file system."""
    fs, hpath = _fs_for(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def publish_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only when it is whole; the name must be unused."""
    fs, target = _fs_for(spark, path)
    folder, name = path.rsplit("/", 1)
    draft = f"{folder}/_{name}-{uuid.uuid4().hex}"
    write_text(spark, draft, text)
    if not fs.rename(_fs_for(spark, draft)[1], target):
        raise FileExistsError(f"{path} could not be published; is there a second writer?")


def read_text(spark: SparkSession, path: str) -> str:
    """The text of a small file."""
    fs, hpath = _fs_for(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def remove_path(spark: SparkSession, path: str) -> bool:
    """Delete a file or folder; callers pass only what they have written themselves."""
    fs, hpath = _fs_for(spark, path)
    return bool(fs.delete(hpath, True))


def _list(spark: SparkSession, path: str, wanted) -> list[str]:
    fs, hpath = _fs_for(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath) if wanted(s)] if fs.exists(hpath) else []


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    return _list(spark, path, lambda s: s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    return _list(spark, path, lambda s: s.isFile())


def _code_digest() -> str:
    """Digest of this library's source, so stored results never outlive the code that made them."""
    import hashlib
    import pathlib

    digest = hashlib.sha1()
    root = pathlib.Path(__file__).parent
    for f in sorted(root.rglob("*.py")):
        digest.update(f.read_bytes())
    return digest.hexdigest()


_CODE_DIGEST = _code_digest()


def input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short digest of the given inputs' files, their sizes and modification times, and the code."""
    import hashlib

    digest = hashlib.sha1(_CODE_DIGEST.encode())
    for p in paths:
        fs, hpath = _fs_for(spark, p)
        digest.update(p.encode())
        if fs.exists(hpath):
            files, found = fs.listFiles(hpath, True), []
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()}:{f.getLen()}:{f.getModificationTime()}")
            digest.update("\n".join(sorted(found)).encode())
    return digest.hexdigest()[:16]


def stream_source(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts: folders as they are, a single file as a glob."""
    fs, hpath = _fs_for(spark, path)
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


_staged: list[str] = []


def stage(df, label: str):
    """Write ``df`` once below the shared checkpoint folder and return it read back.

    Used where one intermediate result feeds several passes (medians, quantiles, joins): the
    passes scan the written columns instead of recomputing the shuffle that produced them, and a
    lost executor re-reads files rather than re-running the lineage.
    """
    spark = df.sparkSession
    path = made_path(spark, "reelhouse", "staging", label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def made_path(spark: SparkSession, *parts: str) -> str:
    """A new path for results that ``remove_staged`` may delete."""
    path = fresh_path(spark, *parts)
    _staged.append(path)
    return path


def remove_staged(spark: SparkSession, after: int = 0) -> int:
    """Delete the staged results and job stores that this process has written, and return their number.

    Call it once the results that read them have been stored or shown. ``after`` spares the first ones.
    """
    removed = 0
    while len(_staged) > after:
        removed += remove_path(spark, _staged.pop())
    return removed


@contextmanager
def staged_within(spark: SparkSession):
    """Delete what is staged inside the block when it ends."""
    before = len(_staged)
    try:
        yield
    finally:
        remove_staged(spark, before)
