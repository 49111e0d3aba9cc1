"""Spark session helpers.

Jobs read every storage location from their arguments. The one exception is scratch
space for jobs that must cut lineage or persist state between steps: it lives under the
folder the cluster names in ``spark.checkpoint.dir``, which is shared by all executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every statmart job expects. Adaptive execution re-plans joins at run time
#: (broadcast when a side turns out small, split skewed partitions), and the UTC session
#: zone keeps TIMESTAMP_NTZ arithmetic free of daylight-saving shifts.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.localShuffleReader.enabled": "true",
    # Broadcast a join side only when its measured size is below this bound; larger
    # sides fall back to a shuffled join. Dimensions grow with the data, so no join
    # in the library forces a broadcast.
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "statmart",
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Return a session configured for statmart jobs.

    ``shuffle_partitions`` should follow the data: about one partition per 128-256 MB of
    shuffled data on a cluster, or the core count for small local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in settings.items():
        if not key.startswith("spark.ui") and not key.startswith("spark.driver"):
            try:
                spark.conf.set(key, value)
            except Exception:  # static settings of an already running session
                pass
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder named by the cluster, or None when unset."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A path for one run of a job, under the cluster's checkpoint folder.

    The folder is created by the first write. When no checkpoint folder is set, a local
    session gets a temporary one; on a cluster that would be invisible to other
    executors, so there the caller must configure a shared folder.
    """
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local["):
            raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder for job state")
        root = tempfile.mkdtemp(prefix="statmart-")
        spark.sparkContext.setCheckpointDir(root)
    return f"{root.rstrip('/')}/statmart/{name}-{uuid.uuid4().hex[:12]}"
