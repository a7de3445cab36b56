"""Session settings and the shared work folder.

Jobs that must cut lineage or stage files use the folder the cluster names in
``spark.checkpoint.dir``; they never pick a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (the people seen on each post) can outgrow memory.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "leadflow", conf=None) -> SparkSession:
    """A session with the settings the jobs assume (AQE on, UTC clock)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Reads ``spark.checkpoint.dir``; when the session has none, the folder
    already registered on the SparkContext is used. Raises when neither is
    set, because a job must not guess a location on a cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/leadflow/{purpose}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Cuts the lineage, so nothing above is computed twice and a lost executor
    costs a re-read; the files' size also tells the planner which joins can
    broadcast.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
