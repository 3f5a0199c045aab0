"""Session settings and shared work folders.

The library never owns the session: it adjusts the SQL settings a query
relies on (UTC time, adaptive execution) and finds the shared folder for
intermediate tables and stream checkpoints in ``spark.checkpoint.dir``.
Only when that setting is missing (a laptop or a test) does it pick a
fresh local folder of its own.
"""

from __future__ import annotations

import re
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

_RUNTIME_SQL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # of a key that a JSON object repeats, the last value counts, as in most JSON parsers
    "spark.sql.variant.allowDuplicateKeys": "true",
    # what streams remember lies on executors' disks instead of in their heaps
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # also where the next step groups or joins by the same key and then needs a shuffle of its own
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings every query assumes and return the session.

    Listing a day-partitioned table runs a distributed listing job; its task
    count is capped at the cluster's parallelism instead of one task per
    folder.
    """
    for key, value in _RUNTIME_SQL_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    width = str(max(1, spark.sparkContext.defaultParallelism))
    if spark.conf.get(key, None) != width:
        spark.conf.set(key, width)
    return spark


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app: str = "tidewater") -> SparkSession:
    """Create a local session with the library's defaults (tools and tests)."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in _RUNTIME_SQL_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return configure(spark)


_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """Folder shared by the cluster for written tables and checkpoints.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint dir).
    Where neither is configured, a local session gets a fresh local folder, and
    a cluster an error: its machines would not see each other's files.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(spark.sparkContext.applicationId)
    if not root:
        existing = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = existing.get() if existing.isDefined() else None
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="tidewater-")
        _LOCAL_ROOTS[spark.sparkContext.applicationId] = root
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder under the shared root that no earlier run has used."""
    return f"{shared_root(spark)}/tidewater/{label}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ensure_importable(spark: SparkSession) -> None:
    """Ship this package to executors once per application (for Python UDFs).

    Executors unpickle UDFs by importing ``tidewater``; where it is not
    installed on the cluster they need a copy. Spark's driver serves the zip to
    them, so the file itself may lie in the driver's own temporary folder.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = Path(__file__).resolve().parent
    archive = Path(tempfile.mkdtemp(prefix="tidewater-")) / "tidewater.zip"
    with zipfile.ZipFile(archive, "w") as zf:
        for file in sorted(package.rglob("*")):
            if file.suffix in (".py", ".sql", ".txt"):
                zf.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _SHIPPED.add(app)
