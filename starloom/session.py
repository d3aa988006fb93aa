"""Session construction and lineage cutting.

Jobs never create their own session; callers pass one in. ``build_session``
is a convenience for scripts and tests with the settings the jobs are tuned
for: adaptive execution (runtime coalescing, skew-join splitting and
broadcast conversion from measured sizes), UTC session time and Arrow
transfer for the few pandas steps.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

_log = logging.getLogger(__name__)

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Coalesce shuffle partitions by the advisory size rather than keeping
    # at least the default parallelism: fewer, fuller tasks.
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    app_name: str = "starloom",
    master: str | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Lineage is cut, and job outputs without a given location are written, in
    the folder the cluster configures, never in a machine-local temporary
    folder, so that a lost executor does not lose the data. When the session
    does not name one, a ``_checkpoints`` folder below the session's
    warehouse directory (the cluster's shared table storage) is used and
    recorded in the session.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = f"{warehouse.rstrip('/')}/_checkpoints"
        _log.warning("spark.checkpoint.dir is not set; using %s", path)
        spark.conf.set("spark.checkpoint.dir", path)
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the checkpoint folder.

    Used where a result is read by two branches of a plan that must agree
    with each other (for example partition-local numbering and the partition
    totals it is offset by), and where recomputation after an executor loss
    could otherwise give a different but equally valid answer.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def table_location(spark: SparkSession, name: str) -> str:
    """The fixed folder of a named table in the session's warehouse, which
    later runs find and replace."""
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for job outputs."""
    import uuid

    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/{name}-{uuid.uuid4().hex[:12]}"
