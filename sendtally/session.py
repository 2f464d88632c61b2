"""Spark session defaults, shared scratch storage, and caching and checkpointing helpers."""

import io
import tempfile
import threading
import uuid
import zipfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SETTINGS_LOCK = threading.RLock()
_SHIP_LIBRARY_LOCK = threading.Lock()
_ARCHIVE_NAME = "sendtally.zip"

_STARTUP_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_DEFAULT_CONF = {"spark.sql.session.timeZone": "UTC"}

# Streaming queries keep every ID they have seen in state, which exceeds the heap at cluster scale.
ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# In local mode, listing directories on the driver is faster than scheduling a listing job, and
# shuffles are small enough that the default minimum partition size would leave most cores idle.
_LOCAL_DEFAULT_CONF = {
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
}


def build_session(
    local_cores: int | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session on the spark-submit master, or in local mode if ``local_cores`` is set.

    SQL settings passed in ``options`` or to spark-submit override this module's defaults.
    """
    builder = SparkSession.builder.appName("sendtally").config(
        map={**_STARTUP_CONF, **(options or {})}
    )
    if local_cores:
        builder = builder.master(f"local[{local_cores}]")
        defaults = (
            _DEFAULT_CONF
            | _LOCAL_DEFAULT_CONF
            | {"spark.sql.shuffle.partitions": str(local_cores)}
        )
    else:
        defaults = _DEFAULT_CONF | ROCKSDB_STATE_CONF
    spark = builder.getOrCreate()
    overrides = dict(spark.sparkContext.getConf().getAll()) | dict(options or {})
    for key in defaults.keys() - overrides.keys():
        spark.conf.set(key, defaults[key])
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be set outside local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {CHECKPOINT_DIR_KEY} to a folder that the whole cluster shares"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="sendtally-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors once, so they do not need it installed."""
    sc = spark.sparkContext
    package_dir = Path(__file__).resolve().parent
    with _SHIP_LIBRARY_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        with zipfile.ZipFile(
            zip_buffer := io.BytesIO(), "w", zipfile.ZIP_DEFLATED
        ) as archive:
            for source in package_dir.rglob("*.py"):
                archive.writestr(
                    source.relative_to(package_dir.parent).as_posix(),
                    source.read_bytes(),
                )
        to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = to_path(f"{new_scratch_path(spark, 'library')}/{_ARCHIVE_NAME}")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        stream = fs.create(path)
        try:
            stream.write(zip_buffer.getvalue())
        finally:
            stream.close()
        sc.addPyFile(fs.makeQualified(path).toUri().toString())


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with nullable columns that the optimiser treats as an empty relation."""
    return spark.range(0).filter("false").drop("id").to(schema)


def reliable_checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to shared storage to truncate lineage and survive executor loss."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(get_shared_folder(rows.sparkSession))
    return rows.checkpoint()


def materialize_to_parquet(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet in the shared directory and reading it back.

    Use this instead of ``reliable_checkpoint`` for iterative joins. A checkpoint inherits its
    plan's size estimate and each join multiplies it, so after a dozen iterations the planner would
    be working with numbers millions of digits long. Parquet files report their actual size.
    """
    path = new_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for multiple actions and unpersist on exit. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, holding a lock so each thread restores the originals."""
    with _SETTINGS_LOCK:
        original_conf = {key: spark.conf.get(key, None) for key in values}
        for key, value in values.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_conf.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)
