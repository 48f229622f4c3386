"""Session helpers: building a session and finding shared storage.

Jobs that write or checkpoint never pick a machine-local folder. They use the
folder the cluster names in `spark.checkpoint.dir`; only when that is unset
(a laptop or a test) do they fall back to the session's warehouse folder and
register it as the checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app: str = "claimsieve", shuffle_partitions: int = 8) -> SparkSession:
    """A session with the settings the jobs are written for: AQE on (runtime
    coalescing, skew-join splitting, broadcast conversion from measured sizes),
    UTC session time, no web UI."""
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    `spark.checkpoint.dir` wins; otherwise a folder under the warehouse
    directory, which is then also registered as the checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        root = _join(warehouse, "_claimsieve")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(_join(root, "checkpoints"))
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    shared_root(spark)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of a job."""
    return _join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Run the queries inside with another value of a setting."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)
