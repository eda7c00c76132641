"""Session helpers: building a session for scripts and finding shared storage.

Jobs that cut lineage or keep durable state write under the folder the
cluster names in ``spark.checkpoint.dir``, which must be shared storage that
every executor sees (HDFS, S3, ABFS...). It is read from the session, never
assumed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def build_session(app: str = "aislewise", master: str | None = None, **conf: str) -> SparkSession:
    """A session for command-line use, with adaptive execution on and UTC
    time; ``conf`` entries override the defaults."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    settings.update(conf)
    for k, v in settings.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage that all executors can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for this run under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/aislewise/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """``df`` written as Parquet to the shared checkpoint folder and read back, so
    that a lost executor does not recompute a long lineage, and iterative jobs
    keep short plans. Spark then plans by the size of the files: a plan that is
    checkpointed in place keeps its estimates, and joins multiply those without
    end over the rounds of a loop."""
    spark, path = df.sparkSession, scratch_dir(df.sparkSession, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
