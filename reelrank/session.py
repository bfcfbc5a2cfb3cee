"""Spark session helpers: a local session for development, and the shared work folder.

Jobs that cut lineage, keep streaming checkpoints or stage intermediate tables write under
the folder the cluster names in ``spark.checkpoint.dir``.  On a cluster that folder must be
shared storage (HDFS, S3, ...); this module never invents a machine-local folder there.
Only a local-mode session without the setting gets a fresh scratch folder, as in tests.
"""

from __future__ import annotations

import gc
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "reelrank") -> SparkSession:
    """A local-mode session with the settings the jobs are tuned for (UTC, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.forceDeleteTempCheckpointLocation", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` (session conf, then the SparkContext).  When it is unset
    and the session runs in local mode, a new scratch folder is created and registered;
    on a cluster an unset value is an error, because a local folder would not survive
    the loss of an executor.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    root = tempfile.mkdtemp(prefix="reelrank-")
    spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: point the SparkContext at the shared folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


_SHIPPED: set[tuple[int, str]] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the Python workers of ``spark``'s executors.

    The Arrow kernels run in Python workers, which import this package.  It is zipped in
    memory once per SparkContext, written under the shared checkpoint folder and added with
    ``addPyFile``, which is how Spark distributes Python code to a cluster.
    """
    import io
    import os
    import zipfile

    sc = spark.sparkContext
    key = (id(sc), sc.applicationId)
    if key in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    path = os.path.join(root, name)
                    zf.write(path, os.path.relpath(path, parent))
    target = f"{run_folder(spark, 'pyfiles')}/reelrank.zip"
    jpath = sc._jvm.org.apache.hadoop.fs.Path(target)
    stream = jpath.getFileSystem(sc._jsc.hadoopConfiguration()).create(jpath)
    try:
        stream.write(bytearray(buffer.getvalue()))
    finally:
        stream.close()
    sc.addPyFile(target)
    _SHIPPED.add(key)


# Where the tables of this run lie; nothing else is ever deleted.
_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Queries run inside delete their shuffle files once they end, instead of when the driver's memory fills.

    Meant for writes, whose result never needs those files again.
    """
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)


def free_unused(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files and cached blocks that no live result refers to.

    It learns of them when the driver's memory is collected, which by itself may come only
    after the executors' disks are full.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def materialize(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` once as a Parquet table under the shared checkpoint folder and read it back.

    Cuts the lineage like ``checkpoint()`` but computes the input only once, and later reads
    get column pruning and filter pushdown.  Survives the loss of any executor.  ``options`` are
    those of the Parquet writer.
    """
    spark = df.sparkSession
    path = run_folder(spark, name)
    with shuffles_freed(spark):
        df.write.options(**options).parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _STAGED[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that ``materialize`` made, once everything computed from them is written too."""
    for table in tables:
        path = table.sparkSession.sparkContext._jvm.org.apache.hadoop.fs.Path(_STAGED.pop(table))
        path.getFileSystem(table.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
