"""Session-level settings the jobs rely on."""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.subflow.output.dir"


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the cluster.

    It is read from the session (``spark.checkpoint.dir`` or the
    SparkContext's checkpoint directory).  Only a local-mode session with no
    setting gets a fresh private folder, as in tests; on a cluster an unset
    directory is an error, because a machine-local folder would not survive
    the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="subflow-ckpt-"))
        return sc.getCheckpointDir()
    raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")


def shared_dir(spark: SparkSession) -> str:
    """Stable shared folder for published tables, stream checkpoints and
    batch ledgers.

    ``spark.subflow.output.dir`` wins when set, then the configured
    ``spark.checkpoint.dir`` itself (not the per-application sub-folder
    SparkContext creates in it), so that a restarted application finds its
    stream progress and loaded batches again.  A local session with neither
    gets a private folder for the life of the session, as in tests.
    """
    configured = spark.conf.get(OUTPUT_DIR_CONF, None)
    if not configured:
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir or spark.subflow.output.dir to a shared folder")
        configured = tempfile.mkdtemp(prefix="subflow-out-")
        spark.conf.set(OUTPUT_DIR_CONF, configured)
    return configured


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` with its file system and, if relative, its working folder."""
    own = spark._jvm.org.apache.hadoop.fs.Path(path)
    return own.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(own).toString()


def output_root(spark: SparkSession, source: str) -> str:
    """Folder that receives the tables built from ``source``: a sub-folder
    of ``shared_dir`` named by a digest of the source path, so a rerun over
    the same input replaces the same tables."""
    base = shared_dir(spark)
    tag = hashlib.sha1(qualified_path(spark, source).encode()).hexdigest()[:16]
    return f"{base.rstrip('/')}/subflow-tables/{tag}"
