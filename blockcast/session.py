"""Session settings and the shared storage locations the jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

#: Spark conf key naming the root folder where jobs keep their tables and models.
STORE_CONF = "spark.blockcast.store"


def build_session(master: str = "local[*]", app: str = "blockcast",
                  shuffle_partitions: int = 8, extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs rely on: adaptive execution, zone-less times,
    Arrow transfer for the few pandas steps and legacy charsets for EUC-KR input."""
    b = (SparkSession.builder.master(master).appName(app)
         .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
         .config("spark.sql.adaptive.enabled", "true")
         .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
         .config("spark.sql.adaptive.skewJoin.enabled", "true")
         .config("spark.sql.session.timeZone", "UTC")
         .config("spark.sql.execution.arrow.pyspark.enabled", "true")
         .config("spark.sql.legacy.javaCharsets", "true")
         .config("spark.ui.enabled", "false"))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def enable_legacy_charsets(spark: SparkSession) -> None:
    """Spark 4 only decodes EUC-KR with the legacy Java charset table enabled."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.sparkContext.getCheckpointDir()
    if d:
        return d
    try:
        return spark.conf.get("spark.checkpoint.dir")
    except Exception:
        return None


def store_root(spark: SparkSession) -> str:
    """Root folder for stored tables and models: ``spark.blockcast.store`` when set, otherwise
    a ``blockcast`` folder under the cluster's shared ``spark.checkpoint.dir``."""
    try:
        root = spark.conf.get(STORE_CONF)
    except Exception:
        root = None
    if not root:
        cp = checkpoint_dir(spark)
        if not cp:
            raise RuntimeError(
                f"set {STORE_CONF} or spark.checkpoint.dir to a shared folder for stored tables")
        # getCheckpointDir() adds a per-application folder; keep the store beside it so it
        # outlives the application.
        root = cp.rstrip("/")
        base = os.path.basename(root)
        if len(base) == 36 and base.count("-") == 4:
            root = os.path.dirname(root)
        root = root + "/blockcast-store"
    return root.rstrip("/")


def dataset_store(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for one input dataset's stored outputs, so loads of different datasets (and
    layouts of different library versions) never mix."""
    from blockcast import __version__
    norm = data_dir.rstrip("/")
    tag = os.path.basename(norm) + "-" + hashlib.sha1(norm.encode()).hexdigest()[:8]
    return "/".join([store_root(spark), f"v{__version__}", tag, *parts])


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its file system's scheme, as code outside Spark needs it."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(jpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


def is_dir(spark: SparkSession, path: str) -> bool:
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(jpath).isDirectory()


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder (empty when it does not exist)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return [s.getPath().getName() for s in fs.listStatus(jpath)]


def write_marker(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small file atomically enough for a commit marker (create, then rename)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    final = jvm.org.apache.hadoop.fs.Path(path)
    tmp = jvm.org.apache.hadoop.fs.Path(path + ".inprogress")
    fs = final.getFileSystem(conf)
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode()))
    out.close()
    fs.rename(tmp, final)


def claim_file(spark: SparkSession, path: str) -> bool:
    """Create an empty file; False when it exists already."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).createNewFile(jpath)


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created itself (never one handed in by a caller)."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath):
        fs.delete(jpath, True)
