"""Session helpers: a configured local or cluster session, and the shared
folder for checkpoints and job scratch output.

Jobs never pick a machine-local folder on their own: they use the folder the
cluster names in ``spark.checkpoint.dir``. Only callers that own the session
(tests, command-line runs) set it, and only when it is unset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are designed for: adaptive execution with skew splitting
# and partition coalescing; Arrow for any pandas exchange.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "loanlens",
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    b = SparkSession.builder.master(master).appName(app_name)
    for k, v in {**RECOMMENDED_CONF, "spark.sql.shuffle.partitions": str(shuffle_partitions), **(conf or {})}.items():
        b = b.config(k, v)
    if checkpoint_dir:
        b = b.config("spark.checkpoint.dir", checkpoint_dir)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


# The folder of the job that runs, if it keeps its stages together.
_run: ContextVar[str | None] = ContextVar("run", default=None)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session. If none is configured, a
    folder in the warehouse, which all executors reach too, becomes that."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(spark.conf.get("spark.checkpoint.dir", None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints")
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder for one step of a job (stream checkpoints, sinks,
    staged tables): in the job's own folder, else in the checkpoint folder."""
    return f"{(_run.get() or checkpoint_root(spark)).rstrip('/')}/loanlens-{purpose}-{uuid.uuid4().hex}"


@contextmanager
def run_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """One new folder for all stages and outputs of a job, so that its owner can
    keep or expire them as a whole."""
    folder = scratch_dir(spark, purpose)
    before = _run.set(folder)
    try:
        yield folder
    finally:
        _run.reset(before)


def materialize(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Compute ``df`` once and cut its lineage: the rows are written as a parquet
    table in the shared folder and read back, so later steps, and a retry after
    a lost executor, start from those files. Unlike an RDD checkpoint, this
    runs the plan once."""
    return store(df, scratch_dir(df.sparkSession, purpose))


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new parquet table and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
