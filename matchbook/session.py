"""Session helpers: shared work folders and a local session for the command line."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def work_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Jobs that cut lineage or keep streaming state write below this folder.  It
    is read from the running context or from ``spark.checkpoint.dir``; a job
    never invents a machine-local folder on its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below :func:`work_dir` for one run of one job."""
    return f"{work_dir(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a new folder below :func:`work_dir` and return it as read back.

    This cuts lineage: what follows reads files that every executor can reach,
    and is planned from their real size.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


class Workspace:
    """Stored tables that are needed until a job's result is stored, and deleted then.

    Used as a context: ``with Workspace(spark) as work: part = work.stored(df, "part")``.
    Whatever the block returns must not read the tables lazily.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.paths: list[str] = []

    def stored(self, df: DataFrame, purpose: str) -> DataFrame:
        """Like :func:`stored`, for the time of the context."""
        path = fresh_dir(self.spark, purpose)
        self.paths.append(path)
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def __enter__(self) -> Workspace:
        return self

    def __exit__(self, *_) -> None:
        jvm = self.spark.sparkContext._jvm
        for path in map(jvm.org.apache.hadoop.fs.Path, self.paths):
            path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        self.paths.clear()


def local_session(app_name: str = "matchbook", cores: int = 8, shuffle_partitions: int = 8,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A single-machine session for development and the command line.

    Without ``checkpoint_dir``, intermediate tables go to a new temporary folder
    of this machine, which is where all of the session's tasks run.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir",
                checkpoint_dir or tempfile.mkdtemp(prefix="matchbook-checkpoints-"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
