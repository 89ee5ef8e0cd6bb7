"""Intermediate results, kept in the shared folder ``spark.checkpoint.dir`` so that they outlive executors."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from cargomirror.storage import Location

_SETUP_LOCK = threading.Lock()


def get_scratch_folder(spark: SparkSession) -> Location:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets Hadoop's scratch folder
    on its default file system.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _SETUP_LOCK:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (
            current_dir
            and Location(spark, configured_dir).holds(Location(spark, current_dir))
        ):
            sc.setCheckpointDir(configured_dir)
        elif not current_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    "set spark.checkpoint.dir to a folder that all executors share"
                )
            sc.setCheckpointDir(
                f"{spark._jsc.hadoopConfiguration().get('hadoop.tmp.dir')}/cargomirror"
            )
        return Location(spark, sc.getCheckpointDir())


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch folder, for output with no explicit destination."""
    return (get_scratch_folder(spark) / f"{prefix}-{uuid.uuid4().hex}").uri


def checkpoint_reliably(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and return a reliable checkpoint of it."""
    get_scratch_folder(df.sparkSession)
    return df.checkpoint()


def write_table(df: DataFrame, target: Location) -> DataFrame:
    """Write ``df`` to a new Parquet folder and return a DataFrame that reads it back."""
    df.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(target.uri)
    return df.sparkSession.read.schema(df.schema).parquet(target.pattern)


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage like ``checkpoint_reliably``, but use compressed Parquet to allow column pruning."""
    return write_table(
        df, Location(df.sparkSession, new_scratch_path(df.sparkSession, prefix))
    )


def write_table_with_metrics(
    df: DataFrame, target: Location, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Write ``df`` with ``write_table`` and also return the aggregate metrics observed during the write."""
    observation = Observation()
    observed = df.observe(
        observation, *[metric.alias(name) for name, metric in metrics.items()]
    )
    return write_table(observed, target), observation.get
