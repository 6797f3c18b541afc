"""Spark session set-up and the shared work folder.

The library needs two SQL settings for its JSON semantics: a repeated key inside one
JSON object keeps its last value, both when parsing into VARIANT and when building maps.
``ensure_semantics`` sets them on any session the library is handed.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

SEMANTIC_CONF = {
    # A repeated key in one JSON object keeps its last value.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.mapKeyDedupPolicy": "LAST_WIN",
}

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    **SEMANTIC_CONF,
}


def build_session(master: str | None = None, app_name: str = "finlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the library's defaults; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_semantics(spark)
    return spark


def ensure_semantics(spark: SparkSession) -> None:
    """Set the SQL settings the JSON and map operators rely on."""
    for key, value in SEMANTIC_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Taken from the session (``spark.checkpoint.dir`` or a folder already set on the
    context).  Only a local-mode session without one gets a fresh temporary folder;
    on a cluster the setting is required, since a machine-local folder would not be
    visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="finlake-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint folder for one job's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/finlake-work/{name}-{uuid.uuid4().hex}"
