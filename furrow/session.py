"""Session settings and the shared folders jobs write to."""

from __future__ import annotations

import posixpath

from pyspark.sql import SparkSession

# Settings the queries are tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

OUTPUT_DIR_CONF = "spark.furrow.output.dir"


def hub_session(app_name: str = "furrow", master: str | None = None, **conf: str) -> SparkSession:
    """Build (or reuse) a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder: ``spark.checkpoint.dir`` of the session.

    Jobs cut lineage and keep their outputs there, never in a machine-local
    folder, so a lost executor's work can be recomputed or re-read.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or call setCheckpointDir) "
            "to a location every executor can reach"
        )
    return path


def output_dir(spark: SparkSession, job: str) -> str:
    """Default output folder of a job: ``spark.furrow.output.dir`` or the shared folder."""
    base = spark.conf.get(OUTPUT_DIR_CONF, None) or posixpath.join(shared_dir(spark), "furrow-output")
    return posixpath.join(base, job)
