"""SparkSession setup tuned for these jobs. The jobs also run on any other session."""

import pickle
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import Broadcast, SparkContext, cloudpickle
from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Models trained concurrently each get a scheduler pool, so none waits for another's entire stage.
    "spark.scheduler.mode": "FAIR",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Number of task slots reserved by each active sequence of short jobs.
_slot_reservations: list[int] = []


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Omit ``master`` when running under ``spark-submit``."""
    builder = SparkSession.builder.appName("quadrille").config(
        map={**SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if is_local(spark) and spark.conf.get(_SHUFFLE_PARTITIONS, None) is None:
        spark.conf.set(_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)
    return spark


def is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for large tables: the greater of shuffle partitions and default parallelism."""
    return max(
        int(spark.conf.get(_SHUFFLE_PARTITIONS)), spark.sparkContext.defaultParallelism
    )


@contextmanager
def local_property(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily set a Spark local property for the jobs, streams and inheritable threads this thread starts."""
    previous_value = spark.sparkContext.getLocalProperty(name)
    spark.sparkContext.setLocalProperty(name, value)
    try:
        yield
    finally:
        spark.sparkContext.setLocalProperty(name, previous_value)


@contextmanager
def reserved_slots(count: int) -> Iterator[None]:
    """Request that long-running stages in other threads leave ``count`` task slots free for this block's short jobs.

    Spark does not preempt tasks, so even with fair scheduling each short job would wait for a long task to finish.
    """
    _slot_reservations.append(count)
    try:
        yield
    finally:
        _slot_reservations.remove(count)


def limit_to_unreserved_slots(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to leave reserved task slots free. Reservations are capped at a quarter of all slots."""
    total_slots = df.sparkSession.sparkContext.defaultParallelism
    reserved = min(sum(_slot_reservations), total_slots // 4)
    return df.coalesce(
        total_slots - reserved if reserved else get_parallelism(df.sparkSession)
    )


def broadcast_model(model: object) -> Broadcast:
    """Broadcast a model of bounded size so it is sent once per executor instead of with every task.

    A plain broadcast pickles classes by reference; this uses cloudpickle to include their code, as task closures do.
    """

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return SparkContext.getOrCreate().broadcast(CloudpickleWrapper())
