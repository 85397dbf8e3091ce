"""Spark session settings and the shared work folder the jobs write to."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans joins and
# coalesces small shuffle partitions at run time, and splits skewed join
# partitions; the session time zone keeps dates and timestamps naive.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "shelfsight",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as the session names it.

    Jobs write their tables, models and stream checkpoints below it, and long
    lineages are cut with ``checkpoint()`` into it, so nothing depends on a
    machine-local folder.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for job output")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


def job_dir(spark: SparkSession, tables_dir: str, *parts: str) -> str:
    """Output folder of one job on one input folder, below the shared folder."""
    whole = tables_dir if "://" in tables_dir else os.path.abspath(tables_dir)
    tag = hashlib.sha1(whole.encode()).hexdigest()[:10]
    name = os.path.basename(os.path.normpath(tables_dir)) or "tables"
    return "/".join([shared_dir(spark), "shelfsight", f"{name}-{tag}", *parts])


def content_tag(spark: SparkSession, *paths: str) -> str:
    """A short name for the present content of datasets: it follows the names,
    sizes and times of their files, so results stored under it never go stale."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    seen = []
    for path in paths:
        root = jvm.org.apache.hadoop.fs.Path(path)
        files = root.getFileSystem(conf).listFiles(root, True)
        while files.hasNext():
            f = files.next()
            seen.append(f"{f.getPath().getName()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(seen)).encode()).hexdigest()[:12]
