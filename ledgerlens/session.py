"""Session settings and the shared work folder.

Jobs that write tables or cut lineage need a folder every executor can reach.
On a cluster that is the folder named by ``spark.checkpoint.dir``; this module
reads it from the session and only supplies one of its own for local runs
(tests, a laptop) where the setting is absent.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

#: Rows that one task groups at a time where every row is a group of its own, more or less.
ROWS_PER_TASK = 200_000

# Settings the reports are designed for.  AQE re-plans joins from runtime
# sizes, coalesces small shuffle partitions and splits skewed join partitions;
# the session time zone is pinned so dates never shift.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state (running aggregates, seen keys) on executor disk.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(
    master: str = "local[*]",
    app_name: str = "ledgerlens",
    shuffle_partitions: int = 8,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
    )
    for key, value in {**RECOMMENDED_CONF, **(extra_conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:  # Spark Connect sessions have no SparkContext
        return None


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` when the session names one.  Only a local
    session without that setting gets a fresh folder of its own, which is
    then registered as the session's checkpoint folder.  A cluster session
    without the setting is an error: a machine-local folder would not be
    visible to the executors.
    """
    configured = _configured_checkpoint_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by "
            "all executors (for example on HDFS or object storage)"
        )
    folder = tempfile.mkdtemp(prefix="ledgerlens-")
    spark.sparkContext.setCheckpointDir(folder)
    return _configured_checkpoint_dir(spark).rstrip("/")


def new_output_folder(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared folder for one run."""
    return f"{shared_folder(spark)}/ledgerlens/{name}-{uuid.uuid4().hex[:12]}"


def in_portions(table: DataFrame, *keys: str, rows: int = ROWS_PER_TASK) -> DataFrame:
    """``table`` with equal ``keys`` brought together, in so many partitions that each has about ``rows`` rows.

    Grouping by these keys, and more, then needs no other shuffle.  A task's memory stays the same however large the table is.
    """
    return table.repartition(1 + table.count() // rows, *keys)
