"""Session helpers: a session builder for jobs and tests, and scratch folders under the
shared checkpoint folder the cluster names in `spark.checkpoint.dir`."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(
    app: str = "fleetbite",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    checkpoint_dir: str | None = None,
    extra: dict | None = None,
    rocksdb_state: bool = True,
) -> SparkSession:
    """Build (or reuse) a session with the settings these jobs assume.

    The session runs in UTC so that "today" and date arithmetic agree everywhere, and keeps
    adaptive execution on so joins against small dimension tables become broadcasts and
    skewed partitions are split at run time. Streaming state goes to RocksDB, which keeps
    large state (every order id a de-duplicating stream has seen) on local disk instead of
    the executor heap; a query keeps the provider it started with across restarts.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    if rocksdb_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf["spark.checkpoint.dir"] = checkpoint_dir
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch space, from the session.

    It is `spark.checkpoint.dir` (or the folder set with `setCheckpointDir`). Jobs never fall
    back to a machine-local temporary folder, because other executors could not read it.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder shared by all executors"
        )
    return base.rstrip("/")


def scratch_path(spark: SparkSession, label: str) -> str:
    """A new, unique folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/fleetbite-{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point `DataFrame.checkpoint()` at the shared folder when the context has none yet."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_dir(spark))

