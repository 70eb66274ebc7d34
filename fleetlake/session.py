"""Session settings the package relies on, and where jobs keep their own files."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

# Every time in the data is a true UTC instant; dates, hours and periods of
# day are taken in UTC, so the session zone must be UTC.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A feed record that repeats a key is still a record; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app_name: str = "fleetlake", master: str | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the settings the package expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SESSION_CONF, "spark.ui.enabled": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every job needs (idempotent)."""
    for key, value in SESSION_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set (a shared file system every executor sees).
    Only a local-mode session without it gets a private folder of its own.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so "
            "streaming state and intermediate tables survive executor loss")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="fleetlake-ckpt-"))
    return sc.getCheckpointDir().rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/fleetlake/{purpose}/{uuid.uuid4().hex}"


_tables_made: ContextVar[list[str] | None] = ContextVar("tables_made", default=None)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the checkpoint root and read
    it back: later jobs read the compressed columnar copy instead of
    recomputing ``df``, and a lost executor re-reads files instead of
    re-running the lineage. ``stored_result`` deletes such tables."""
    path = work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    made = _tables_made.get()
    if made is not None:
        made.append(path)
    return df.sparkSession.read.parquet(path)


def _delete_table(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def stored_result(spark: SparkSession, purpose: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``materialize`` what ``build`` returns, then delete every table that was
    materialized on the way to it, so only the result stays."""
    made: list[str] = []
    token = _tables_made.set(made)
    path = work_dir(spark, purpose)
    try:
        build().write.parquet(path)
    finally:
        _tables_made.reset(token)
        for table in made:
            _delete_table(spark, table)
    outer = _tables_made.get()
    if outer is not None:
        outer.append(path)
    return spark.read.parquet(path)


@contextmanager
def stored_copy(df: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """``materialize`` for results that are stored or collected inside the
    block: the copy is deleted at its end."""
    spark = df.sparkSession
    path = work_dir(spark, purpose)
    try:
        df.write.parquet(path)
        yield spark.read.parquet(path)
    finally:
        _delete_table(spark, path)


@contextmanager
def small_reads(spark: SparkSession, size: str = "16m") -> Iterator[None]:
    """Inside the block, a task reads at most ``size`` of stored files. Compressed
    pings take many times their stored size once a task sorts them, so this size
    bounds the task's memory."""
    key = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(key)
    spark.conf.set(key, size)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def read_if_stored(reader, path: str) -> DataFrame | None:
    """``reader.parquet(path)``, or None where nothing is stored yet. Any other
    failure is raised, so unreadable data is never taken for no data."""
    try:
        return reader.parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
