"""Stream sources and idempotent sinks for micro-batch upserts.

Parquet files cannot be updated in place, so an upsert is written as a new
version: each micro-batch writes its changed rows into the partition
``_version=<batch id>`` with dynamic partition overwrite.  Replaying a batch
after a failure rewrites the same partition, which makes the write
idempotent.  The current table is the newest version of each key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchbook.operators.relational import latest_per_key

VERSION = "_version"


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, path: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a Parquet table (a folder of files, or one file) as a stream of new files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    folder, name = path.rstrip("/").rsplit("/", 1)
    return reader.option("pathGlobFilter", name).parquet(folder)


def write_version(df: DataFrame, path: str, batch_id: int) -> None:
    """Write ``df`` as version ``batch_id`` of the table at ``path`` (replay-safe).

    Only the partition of this batch id is replaced: a micro-batch replayed
    after a failure rewrites the output of its own earlier attempt and leaves
    every other version in place.
    """
    df.withColumn(VERSION, F.lit(batch_id).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy(VERSION).parquet(path)


def read_versions(spark: SparkSession, path: str) -> DataFrame | None:
    """All versions written at ``path``, or None while no version holds any rows."""
    if not _is_dir(spark, path):
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise


def current_rows(spark: SparkSession, path: str, keys: Sequence[str],
                 columns: Sequence[str]) -> DataFrame | None:
    """Newest version of every key of a versioned table."""
    versions = read_versions(spark, path)
    if versions is None:
        return None
    latest = latest_per_key(versions, keys, [(VERSION, "desc", "last")],
                            payload=[c for c in columns if c not in keys])
    return latest.select(*columns)


def run_until_caught_up(stream: DataFrame, checkpoint: str, output_mode: str,
                        process: Callable[[DataFrame, int], None] | None = None,
                        sink_path: str | None = None, sink_format: str = "parquet") -> StreamingQuery:
    """Process everything available now, then stop; progress is kept in ``checkpoint``.

    Either ``process`` (a function of a micro-batch and its id) or a file
    ``sink_path`` receives the output.
    """
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if process is not None:
        writer = writer.foreachBatch(process)
    else:
        writer = writer.format(sink_format).option("path", sink_path)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
