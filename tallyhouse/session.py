"""Spark session setup, tuning settings and the shared directory for intermediate tables."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import wraps
from typing import ParamSpec, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")
P = ParamSpec("P")

BROADCAST_BYTES_SETTING = "spark.tallyhouse.broadcastBytes"
HOT_KEY_ROWS_SETTING = "spark.tallyhouse.hotKeyRows"
BUCKET_ROWS_SETTING = "spark.tallyhouse.bucketRows"

DEFAULT_BROADCAST_BYTES = 32 * 1024 * 1024
DEFAULT_HOT_KEY_ROWS = 100_000
DEFAULT_BUCKET_ROWS = 1_000_000

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"

_temporary_stages: ContextVar[list[str]] = ContextVar("temporary_stages")


def build_session(
    name: str = "tallyhouse",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit.

    In local mode, shuffles use one partition per core unless configured otherwise. Spark's default
    of 200 would require committing 200 state stores in every streaming micro-batch.
    """
    builder = SparkSession.builder.appName(name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    spark = builder.config(map=dict(settings or {})).getOrCreate()
    if _is_local(spark) and not spark.conf.get(_PARTITIONS_SETTING, None):
        spark.conf.set(_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism)
    return spark


def get_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, at which a lookup table is broadcast."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def get_hot_key_rows(spark: SparkSession) -> int:
    """Return the row count at or below which a key is never treated as skewed."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_bucket_rows(spark: SparkSession) -> int:
    """Return the target number of votes per bucket in a streaming job's keyed tables."""
    return int(spark.conf.get(BUCKET_ROWS_SETTING, str(DEFAULT_BUCKET_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get(_PARTITIONS_SETTING))


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the directory shared by all executors.

    On a cluster, configure this directory with ``spark.checkpoint.dir``. Only local mode can fall
    back to a temporary directory.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tallyhouse-"))
        shared_dir = context.getCheckpointDir()
    return f"{shared_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a Parquet staging table in the shared directory and read it back.

    Unlike a cache, the copy survives executor loss and truncates the lineage. Unlike a row-based
    checkpoint, it is columnar and gives the planner accurate size statistics.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "stage")
    frame.write.parquet(path)
    _temporary_stages.get([]).append(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the staging tables that ``materialize`` wrote inside the block.

    A job's result may depend on these tables, so it must be consumed inside the block.
    """
    paths: list[str] = []
    token = _temporary_stages.set(paths)
    try:
        yield
    finally:
        _temporary_stages.reset(token)
        _remove_stages(spark, paths)


def drops_spent_stages(job: Callable[P, DataFrame]) -> Callable[P, DataFrame]:
    """Decorate a job to delete any of its staging tables that its result does not depend on."""

    @wraps(job)
    def wrapper(*args: P.args, **kwargs: P.kwargs) -> DataFrame:
        paths: list[str] = []
        token = _temporary_stages.set(paths)
        try:
            result = job(*args, **kwargs)
            scanned_dirs = _get_scanned_folders(result) if paths else set()
            unused_paths = [
                path for path in paths if path.rpartition("/")[2] not in scanned_dirs
            ]
            _remove_stages(result.sparkSession, unused_paths)
            paths = [path for path in paths if path not in unused_paths]
            return result
        finally:
            _temporary_stages.reset(token)
            _temporary_stages.get([]).extend(paths)

    return wrapper


def resolve_hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    inherit = inheritable_thread_target(spark)
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inherit(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _remove_stages(spark: SparkSession, staging_paths: Iterable[str]) -> None:
    for staging_path in staging_paths:
        fs, path = resolve_hadoop_path(spark, staging_path)
        fs.delete(path, True)


def _get_scanned_folders(frame: DataFrame) -> set[str]:
    """Return the directory names a DataFrame scans. ``inputFiles`` would miss its subqueries."""
    as_java = frame.sparkSession._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    plan = frame._jdf.queryExecution().analyzed()
    return {
        root.getName()
        for subplan in (plan, *as_java(plan.subqueriesAll()))
        for leaf in as_java(subplan.collectLeaves())
        if leaf.nodeName() == "LogicalRelation"
        and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation"
        for root in as_java(leaf.relation().location().rootPaths())
    }


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
