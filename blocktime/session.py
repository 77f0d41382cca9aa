"""Spark session setup and the shared directory for intermediate results."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import NamedTuple, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing the Python call site of each column expression makes building plans much slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


class Setting(NamedTuple):
    """An integer setting that can be overridden in the session configuration."""

    name: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.name, str(self.default)))


# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = Setting("spark.blocktime.broadcastBytes", 64 * 2**20)
# Row count at which a join key is treated as skewed and salted across several tasks.
HOT_KEY_ROWS = Setting("spark.blocktime.hotKeyRows", 100_000)
# Maximum input size per micro-batch, so a large backlog is split into several batches.
BATCH_BYTES = Setting("spark.blocktime.batchBytes", 64 * 2**30)
# Number of buckets for a new keyed table.
TABLE_BUCKETS = Setting("spark.blocktime.tableBuckets", 16)

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def build_session(
    app_name: str = "blocktime",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Leave ``master`` unset when using ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions, before AQE coalescing."""
    return int(spark.conf.get(SHUFFLE_PARTITIONS_KEY))


@contextmanager
def with_default(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Temporarily set a Spark SQL config value, unless the user has already set it."""
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="blocktime-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path inside the shared directory."""
    return f"{get_shared_dir(spark)}/blocktime-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, so executor loss cannot change them."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across several actions, and unpersist on exit."""
    coalesce_conf_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    with with_default(rows.sparkSession, coalesce_conf_key, "true"):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def run_concurrently(
    spark: SparkSession, actions: Sequence[Callable[[], T]], max_workers: int = 16
) -> list[T]:
    """Run independent Spark actions concurrently, so that short stages don't leave cores idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
