"""Session-level helpers: the shared work folder and bounded collects."""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import DataFrame, SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder named by ``spark.checkpoint.dir``.

    Every table this library publishes lives below that folder, so that all
    executors see it. Only a local-mode session may run without the setting;
    it then gets a private temporary folder, registered as its checkpoint
    directory too.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by the cluster"
        )
    key = sc.applicationId
    if key not in _LOCAL_FALLBACK:
        _LOCAL_FALLBACK[key] = tempfile.mkdtemp(prefix="petrofold-")
        sc.setCheckpointDir(_LOCAL_FALLBACK[key])
    return _LOCAL_FALLBACK[key]


def work_path(spark: SparkSession, data_dir: str, *parts: str) -> str:
    """A folder for published relations built from ``data_dir``.

    Relations built from different inputs never overwrite each other; a rerun
    over the same input replaces what the previous run wrote.
    """
    # Only a local path depends on the working folder; an address of another store is complete.
    place = data_dir.rstrip("/") if ":/" in data_dir else os.path.abspath(data_dir)
    tag = hashlib.sha1(place.encode()).hexdigest()[:12]
    return "/".join([shared_dir(spark), "petrofold", tag, *parts])


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint`` usable: register the shared folder."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark) + "/checkpoints")


def collect_bounded(df: DataFrame, limit: int, what: str) -> list:
    """Collect a small table, refusing one that exceeds ``limit`` rows."""
    rows = df.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"{what} holds more than {limit} rows; expected a small table")
    return rows
