"""Lake layout and the shared folders a job writes to.

All layers sit under one root: ``<root>/bronze``, ``<root>/silver`` and
``<root>/gold/<table>``.  Lineage is cut with reliable checkpoints in the
folder the cluster names in ``spark.checkpoint.dir``; a job never writes to a
machine-local temporary folder.
"""

import gc
import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.hourglass.lake.root"


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, from ``spark.checkpoint.dir``.

    Where that is unset, it is a folder in the session's warehouse, which all
    executors share as well.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def new_run_root(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's tables.

    Under ``spark.hourglass.lake.root`` when that is set, else under the
    shared checkpoint folder.  A unique suffix means a run never replaces
    output it did not make.
    """
    base = spark.conf.get(LAKE_ROOT_CONF, None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Lake:
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver/events"

    @property
    def quarantine_events(self) -> str:
        return f"{self.root}/silver/quarantine_events"

    @property
    def quarantine_lines(self) -> str:
        return f"{self.root}/silver/quarantine_lines"

    def gold(self, table: str) -> str:
        return f"{self.root}/gold/{table}"

    def gold_state(self, table: str) -> str:
        """What a refresh of gold needs to know beyond the gold tables themselves."""
        return f"{self.root}/gold_state/{table}"

    @property
    def copies(self) -> str:
        """All delivered copies of events, of which silver holds the best."""
        return f"{self.root}/silver/copies"

    @property
    def compacting(self) -> str:
        """Silver rows whose files are being replaced by larger ones; empty otherwise."""
        return f"{self.root}/silver/compacting"


def is_inside(path: str, folder: str) -> bool:
    """True when ``path`` is ``folder`` or lies below it (compared as URIs)."""
    def norm(p):
        p = p[len("file:"):] if p.startswith("file:") else p
        return os.path.normpath(p.replace("///", "/")) if "://" not in p else p.rstrip("/")
    a, b = norm(path), norm(folder)
    return a == b or a.startswith(b.rstrip("/") + "/")


# Storage that Hadoop and Arrow name differently.
ARROW_SCHEMES = [
    (r"^s3[an]://", "s3://"),
    (r"^dbfs:/+", "file:///dbfs/"),  # mounted there on every node
    (r"^wasbs?://([^@/]+)@([^./]+)\.blob\.", r"abfss://\1@\2.dfs."),
    (r"^file:/(?!/)", "file:///"),
]


def arrow_uri(uri: str) -> str:
    """The name Arrow has for a Hadoop-style URI or a plain path."""
    for pattern, name in ARROW_SCHEMES:
        uri = re.sub(pattern, name, uri)
    return uri if re.match(r"^[a-z][a-z0-9+.-]*:", uri) else "file://" + os.path.abspath(uri)


def arrow_filesystem(uri: str):
    """A pyarrow filesystem and path for a Hadoop-style URI or a plain path."""
    return pafs.FileSystem.from_uri(arrow_uri(uri))


def materialize(df):
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    Used where a plan reads the same intermediate result several times (a
    per-key summary joined back to its rows, say): without it each branch
    would rescan the input and repeat its shuffles.  Reliable checkpoints
    survive lost executors; local ones would not.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def is_stored(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """The name of a new shared folder, which is removed at the end of the block."""
    path = new_run_root(spark, "temporary")
    try:
        yield path
    finally:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def store_pass(df: DataFrame, folder: str) -> DataFrame:
    """``df`` stored in a new part of ``folder`` and read back.

    For loops that join the tables of one pass to make those of the next.  A
    checkpoint keeps the estimated size of its table, and each join multiplies
    estimates: after some passes the number itself fills the driver's memory.
    Stored files have a known size.
    """
    path = f"{folder}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_table(df: DataFrame) -> Iterator[DataFrame]:
    """``df`` stored in a new shared folder, which is removed at the end of the block."""
    with temporary_folder(df.sparkSession) as path:
        df.write.parquet(path)
        yield df.sparkSession.read.parquet(path)


@contextmanager
def temporary_checkpoints(spark: SparkSession) -> Iterator[None]:
    """Checkpoints made in the block are removed at its end; nothing read later may need them."""
    shared = checkpoint_dir(spark).rsplit("/", 1)[0]
    with temporary_folder(spark) as path:
        spark.sparkContext.setCheckpointDir(path)
        try:
            yield
        finally:
            spark.sparkContext.setCheckpointDir(shared)


def release_shuffles(spark: SparkSession) -> None:
    """Let the executors remove the shuffle files of results that are no longer used.

    Spark removes them when the driver's memory of the plans that made them is
    collected, which may be late in a job of many large steps.
    """
    gc.collect()
    spark._jvm.System.gc()
