"""Spark session setup and shared storage for intermediate job results."""

import math
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Plans are built faster when the Python call site of each expression isn't recorded.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Each streaming query runs in a cloned session. These let the clones share the codegen cache.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    # Allow small input splits: compressed documents are expensive per byte and uploads are tiny.
    "spark.sql.files.openCostInBytes": "512k",
}


def build_session(
    app_name: str = "tillworks", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master and resources come from ``settings`` or spark-submit.

    This session is only tuned for performance; the jobs give the same results in any other.
    """
    merged_settings = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )
    apply_defaults(spark, _SQL_DEFAULTS)
    if is_local_mode(spark):
        # Partition discovery would otherwise launch one task per daily partition.
        parallelism_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
        apply_defaults(
            spark, {parallelism_key: str(spark.sparkContext.defaultParallelism)}
        )
    return spark


def apply_defaults(spark: SparkSession, defaults: Mapping[str, str]) -> list[str]:
    """Apply defaults for config keys that are unset in the session, and return those keys."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    return unset_keys


def rows_per_task(spark: SparkSession) -> int:
    """Return the maximum rows of one key a task may receive before the key is split further."""
    return int(spark.conf.get("spark.tillworks.rowsPerTask", "250000"))


def estimate_task_count(materialized_df: DataFrame) -> int:
    """Return a task count that uses every core and limits each task to about ``rows_per_task``."""
    spark = materialized_df.sparkSession
    min_tasks = math.ceil(materialized_df.count() / rows_per_task(spark))
    return max(min_tasks, spark.sparkContext.defaultParallelism)


def is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_shared_folder(spark: SparkSession) -> str:
    """Return a folder that is accessible to all executors and survives executor loss.

    On a cluster it must be configured in ``spark.checkpoint.dir``. Only local mode falls back
    to a temporary folder.
    """
    folder = (
        spark.conf.get(_SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {_SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    folder = tempfile.mkdtemp(prefix="tillworks-")
    spark.conf.set(_SHARED_FOLDER_SETTING, folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, so it can be reused even after executor loss."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(df.sparkSession))
    return df.checkpoint()


def materialize_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Use over ``materialize`` for iterative self-joins.

    A checkpoint keeps its plan's size estimate. A self-join squares that estimate on every
    iteration, until planning takes longer than execution.
    """
    path = new_work_folder(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> None:
    """Run independent Spark actions concurrently; wait for all, then raise the first failure."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    for future in futures:
        future.result()
