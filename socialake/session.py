"""Session settings and the shared storage folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Session option naming the root folder of the lake; defaults to a folder under the
# cluster's checkpoint directory, which is shared by every executor.
ROOT_OPTION = "spark.socialake.root"

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(app_name: str = "socialake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution and skew-join handling on; the UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint directory the cluster names, or None when unset."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Apply ``spark.checkpoint.dir`` to the context if only the setting is present."""
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
    elif _is_local(spark):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="socialake-"))
    else:
        raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return spark.sparkContext.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def storage_root(spark: SparkSession) -> str:
    """Root folder of the lake: the ``spark.socialake.root`` option, else ``<checkpoint dir>/socialake``.

    A local-mode session (one machine is the whole cluster) without either setting gets a
    fresh checkpoint folder of its own; on a cluster the setting is required, because a
    machine-local folder is not visible to the executors.
    """
    root = spark.conf.get(ROOT_OPTION, None)
    if root:
        return root.rstrip("/")
    directory = checkpoint_dir(spark)
    if not directory:
        if not _is_local(spark):
            raise RuntimeError(f"set {ROOT_OPTION} or spark.checkpoint.dir to a shared folder")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="socialake-"))
        directory = spark.sparkContext.getCheckpointDir()
    return directory.rstrip("/") + "/socialake"


def lake_root_for(spark: SparkSession, source_root: str) -> str:
    """Lake folder for one source dataset, so that jobs over different sources never mix outputs."""
    tag = uuid.uuid5(uuid.NAMESPACE_URL, str(source_root).rstrip("/")).hex[:12]
    return f"{storage_root(spark)}/lake-{tag}"


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the storage root for one run's outputs."""
    return f"{storage_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"
