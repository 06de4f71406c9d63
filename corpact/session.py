"""Session helpers: the shared work folder and session settings the jobs rely on."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name storage that every executor can reach.
    Only a local session without the setting gets a fresh temporary folder,
    which is then recorded in the session so later calls agree.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and job output"
            )
        root = tempfile.mkdtemp(prefix="corpact-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """A folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/corpact/{job}/{run_id or uuid.uuid4().hex}"


def enable_gbk(spark: SparkSession) -> None:
    """Allow the GBK charset in CSV readers and writers (off by default in Spark 4)."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Tables opened inside list their folders in four tasks a core at most.

    Spark starts a task for each folder, up to 10,000, and with a folder for
    each ticker starting them takes far longer than the listing.
    """
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(key)
    spark.conf.set(key, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(key, before)
