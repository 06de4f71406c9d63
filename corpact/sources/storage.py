"""Versioned tables on any Hadoop file system: immutable versions plus commit files.

A versioned table lives under one root folder:

* ``<root>/v=<id>/...``        one complete version, written once, never changed;
* ``<root>/_commits/<n>.txt``  commit ``n`` names the folder (relative to the root)
  that became current.

A job writes a new version folder in full, then adds the next commit file.
Readers follow the highest commit, so the previous version stays readable
until the new one is committed, and a run that stops part way leaves only an
uncommitted folder that no reader sees.  Commit files are created once (the
create fails if the name is taken), so two writers cannot both commit ``n``.
Nothing is deleted or renamed over.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def local_path(spark: SparkSession, path: str) -> str | None:
    """``path`` as the operating system names it, or None when it isn't on a local disk."""
    fs, hpath = _fs(spark, path)
    return hpath.toUri().getPath() if fs.getUri().getScheme() == "file" else None


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under ``folder`` (empty when it is absent)."""
    fs, hpath = _fs(spark, folder)
    if not fs.exists(hpath):
        return []
    return [status.getPath().getName() for status in fs.listStatus(hpath)]


def read_text(spark: SparkSession, path: str) -> str:
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create ``path`` holding ``text``; False when the name is already taken.

    The text is written under another name first, so ``path`` is never seen
    empty or half written, also after a stop.
    """
    fs, hpath = _fs(spark, path)
    if fs.exists(hpath):
        return False
    _, draft = _fs(spark, f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(draft, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    jvm = spark.sparkContext._jvm
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    keep_existing = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(draft, hpath, keep_existing)
    except Exception as error:
        fs.delete(draft, False)
        if "FileAlreadyExistsException" in str(error):
            return False
        raise
    return True


def spread_by_ticker(df: DataFrame) -> DataFrame:
    """``df`` dealt by ticker over all shuffle partitions, to write a file for each ticker.

    Such a write costs time for each file more than for each byte.  With the
    number of partitions given, adaptive execution doesn't gather thousands of
    small files in a few tasks.  The hash keeps this shuffle apart from an
    earlier one by ticker, which Spark would use in its place.
    """
    partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(partitions, F.xxhash64("ticker"))


def for_many_files(writer: DataFrameWriter) -> DataFrameWriter:
    """``writer`` set up to write thousands of files, when they go to a local disk.

    There Hadoop starts a process to set the permissions of each new file, and
    another for its checksum file.  The raw local file system writes no checksum
    files.  Other file systems are not touched by these options.
    """
    return writer.options(
        **{"fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem", "fs.file.impl.disable.cache": "true"}
    )


class VersionedTable:
    """A table kept as committed versions under ``root`` (see module doc)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @property
    def _commits(self) -> str:
        return f"{self.root}/_commits"

    def _commit_numbers(self) -> list[int]:
        names = list_names(self.spark, self._commits)
        return sorted(int(n.split(".")[0]) for n in names if n.endswith(".txt") and n.split(".")[0].isdigit())

    def current(self) -> str | None:
        """Path of the current version, or None before the first commit."""
        numbers = self._commit_numbers()
        if not numbers:
            return None
        name = read_text(self.spark, f"{self._commits}/{numbers[-1]:09d}.txt").strip()
        return f"{self.root}/{name}"

    def new_version(self) -> str:
        """A fresh, unused version folder to write into."""
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        return f"{self.root}/v={stamp}-{uuid.uuid4().hex[:8]}"

    def last_commit(self) -> int:
        """Number of the latest commit, 0 before the first."""
        return max(self._commit_numbers(), default=0)

    def commit(self, version: str, after: int | None = None) -> int:
        """Make ``version`` (a folder under the root) current; returns its commit number.

        A job that built the version on what commit ``after`` left passes that
        number: the commit fails if the table has changed since.
        """
        version = version.rstrip("/")
        if not version.startswith(self.root + "/"):
            raise ValueError(f"{version} is not under {self.root}")
        name = version[len(self.root) + 1 :]
        while True:
            last = self.last_commit()
            if after is not None and last != after:
                raise RuntimeError(f"{self.root} has changed since commit {after}; run again from commit {last}")
            if create_text(self.spark, f"{self._commits}/{last + 1:09d}.txt", name):
                return last + 1
