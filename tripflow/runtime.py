"""Session-level helpers: the shared scratch folder and lineage."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage, stage intermediate tables or keep streaming progress
    write below it.  It must be set on the session: a machine-local temporary
    folder would not survive the loss of an executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.sparkContext.getCheckpointDir()
    if not path:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return path.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-before-used folder path under the shared folder."""
    return f"{shared_dir(spark)}/tripflow-{purpose}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the shared folder when nothing else has."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir(spark))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the shared folder, for iterative plans."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def with_columns_once(df: DataFrame, **exprs) -> DataFrame:
    """Add columns that are evaluated exactly once per row.

    Filters above a projection are normally rewritten into copies of the
    projected expressions and pushed below it, so a costly parse referenced by
    several predicates would run once per reference.  Producing the columns
    from a one-row ``inline`` generator keeps them as computed attributes: later
    filters read the values instead of re-deriving them.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in exprs.items()])
    return df.select("*", F.inline(F.array(packed)))


def written(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back: worked out once, however often it is read."""
    path = new_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
