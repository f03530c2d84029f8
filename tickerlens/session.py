"""Spark session construction and the shared working folder for checkpoints."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession

# Settings every job relies on: UTC dates, adaptive execution (runtime
# coalescing, skew-join splitting and broadcast conversion from measured sizes).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "tickerlens", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's default settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, stream state and job outputs.

    Taken from ``spark.checkpoint.dir``.  Only a local-mode session without
    that setting gets a fresh folder of its own (made once per session), so
    tests and laptops work; a cluster session must name a shared folder.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    key = id(sc)
    if key not in _LOCAL_ROOTS:
        folder = tempfile.mkdtemp(prefix="tickerlens-")
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(os.path.join(folder, "rdd"))
        _LOCAL_ROOTS[key] = folder
    return _LOCAL_ROOTS[key]


_LOCAL_ROOTS: dict[int, str] = {}


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared working folder (see :func:`checkpoint_root`)."""
    root = checkpoint_root(spark)
    if root.startswith("file:"):
        root = root[len("file:"):]
    return os.path.join(root, "tickerlens", *parts)
