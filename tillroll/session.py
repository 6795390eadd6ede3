"""Session settings and shared storage locations.

``build_session`` gives a session tuned for the library's plans: adaptive
execution on (runtime broadcast of small sides, skew-join splitting,
partition coalescing), whole-stage codegen, Arrow for pandas exchange and
the web UI off.

Jobs that write tables (reports, streaming sinks, checkpoints) put them under
``spark.checkpoint.dir``, the shared folder a cluster names for this purpose.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the library's plans rely on; each can be overridden by the caller.
DEFAULT_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "tillroll",
                  settings: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    merged = dict(DEFAULT_SETTINGS)
    merged.update(settings or {})
    for key, value in merged.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    try:
        return spark.sparkContext.master.startswith("local")
    except Exception:
        return False


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    The session's setting is used as given. Only a session running in local
    mode with no setting gets a fresh folder of its own (set as the context's
    checkpoint folder, so later calls agree); on a cluster a missing setting
    is an error, because a machine-local folder is invisible to executors.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:
            root = None
    if not root and _is_local(spark):
        import tempfile
        root = tempfile.mkdtemp(prefix="tillroll-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for tables "
            "and checkpoints written by tillroll jobs")
    return root.rstrip("/")


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/tillroll/{name}-{uuid.uuid4().hex[:12]}"


def stable_location(spark: SparkSession, name: str, *parts: str) -> str:
    """A folder under the checkpoint root that is the same on every run.

    Jobs that resume after a stop keep their progress here; ``parts`` (for
    example the input folder) are hashed into the name so different inputs
    never share progress.
    """
    import hashlib
    digest = hashlib.sha1("\x00".join(parts).encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark)}/tillroll/{name}/{digest}"
