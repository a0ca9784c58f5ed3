"""Session settings the library reads: the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import SparkSession


def checkpoint_base(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (the cluster's setting)."""
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if configured:
        return configured.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/").rsplit("/", 1)[0]
    raise RuntimeError("spark.checkpoint.dir is not set; the warehouse needs a shared folder")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the configured shared folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_base(spark))


__all__ = ["checkpoint_base", "ensure_checkpoint_dir"]
