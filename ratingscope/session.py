"""Session construction and shared working folders."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every job in this package assumes: adaptive execution (runtime
# partition coalescing, skew-join splitting, runtime broadcast decisions that
# are based on measured sizes), UTC day boundaries and Arrow for pandas UDFs.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "ratingscope",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the package defaults applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Taken from the session: the SparkContext checkpoint directory when one is
    set, else ``spark.checkpoint.dir``.  Jobs that keep state (streams, keyed
    tables, iterative models) put everything under this folder so that it
    survives the loss of any executor.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if directory:
        return directory.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir().rstrip("/")
    raise RuntimeError(
        "no checkpoint folder: set spark.checkpoint.dir to a shared location")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def step_dir(spark: SparkSession, given: str | None, purpose: str) -> str:
    """Where a job writes: the folder its caller gave, else a fresh one under the checkpoint root."""
    return given or new_work_dir(spark, purpose)


def cut_lineage(df):
    """Checkpoint ``df`` into the shared checkpoint folder and return the saved copy.

    The returned frame reads the checkpoint files, so a loop that cuts its
    lineage every step neither grows its plan nor replays earlier steps
    when an executor is lost.
    """
    return df.checkpoint(eager=True)
