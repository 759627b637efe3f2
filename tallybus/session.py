"""Session helpers: building a session and finding a shared working folder.

Jobs that must materialise an intermediate table, keep streaming checkpoints or
write a sink need a folder every executor can reach.  That folder comes from the
session's ``spark.checkpoint.dir`` setting (or the SparkContext checkpoint
directory).  Only a local-mode session without either setting gets a private
temporary folder, which is what tests and laptop runs use.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every session of this library benefits from: adaptive execution for
#: runtime partition coalescing and skew splitting, UTC session time, RocksDB for
#: streaming state that grows with the vocabulary, and Arrow for pandas batches.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None,
    app_name: str = "tallybus",
    shuffle_partitions: int | None = None,
    extra_conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's recommended settings.

    The master and the number of shuffle partitions are set only if given, so
    that those of ``spark-submit`` hold.
    """
    builder = SparkSession.builder.appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if master:
        conf["spark.master"] = master
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, sinks and materialised tables.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint directory).
    When neither is set, a local-mode session gets a fresh temporary folder,
    which also becomes its checkpoint directory; any other session is refused,
    because a machine-local folder is invisible to the other executors.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder that every executor "
            "can reach (HDFS, S3, a shared mount) before running this job"
        )
    folder = tempfile.mkdtemp(prefix="tallybus-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A folder name under the working folder that no earlier run has used."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex}"
