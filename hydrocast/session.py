"""Session construction and shared-storage location."""

from __future__ import annotations

import tempfile

from pyspark.sql import DataFrame, SparkSession

# Every per-cast operator partitions, orders and groups by this key.  Keeping
# the scan table hash-partitioned on it lets windows, grouped pandas stages and
# joins to per-cast tables reuse one shuffle.
CAST_KEY = ["cruise_id", "file_key"]


def build_session(master: str = "local[*]", shuffle_partitions: int | None = None,
                  app: str = "hydrocast", checkpoint_dir: str | None = None) -> SparkSession:
    """A session with the settings the jobs expect.

    AQE stays on so shuffle partitions coalesce for small cruises and skewed
    joins split at run time.  The UI stays off.  ``checkpoint_dir`` is only
    applied when the cluster has not named one already.
    """
    builder = (
        SparkSession.builder.master(master).appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        # checkpointed dimension tables are removed once no plan refers to them
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    if shuffle_partitions is not None:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    if checkpoint_dir and not _configured_checkpoint_dir(spark):
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark


def _configured_checkpoint_dir(spark: SparkSession) -> str | None:
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def materialize(df: DataFrame) -> DataFrame:
    """Write a dimension table (per-cruise parameters, coefficients, per-cast
    stations) to the session's checkpoint folder and return it with its
    lineage cut.  Plans that reference it several times then read the
    written rows instead of re-running the parsing behind it, and a lost
    executor does not force that parsing to rerun."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(storage_root(spark))
    return df.checkpoint(eager=True)


def storage_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that write tables (stores, quarantine lists, streaming progress) put
    them under this folder so that every executor sees them.  Only a
    single-machine (``local``) session without one gets a fresh scratch
    folder; on a cluster an unset folder is an error.
    """
    value = _configured_checkpoint_dir(spark)
    if not value:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir is not set; name a shared folder for stored tables")
        value = tempfile.mkdtemp(prefix="hydrocast-")
        spark.conf.set("spark.checkpoint.dir", value)
        spark.sparkContext.setCheckpointDir(value)
    return value.rstrip("/")
