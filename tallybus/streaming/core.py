"""Streaming plumbing: table streams, idempotent batch sinks, running to the end.

Sinks written from ``foreachBatch`` overwrite one sub-folder per micro-batch
(``batch_id=<n>``).  Spark may replay a micro-batch after a failure; the replay
rewrites the same sub-folder, so every batch lands exactly once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallybus.sources.files import exists, is_folder, subfolders
from tallybus.sources.tables import table_path


def table_stream(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one landed table as a stream, with the schema declared up front.

    The table is either one file ``<name>.parquet`` in ``base_dir`` or a folder
    of that name that writers keep appending files to.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def batch_writer(folder: str, fmt: str = "parquet") -> Callable[[DataFrame, int], None]:
    """A foreachBatch function writing each micro-batch to its own sub-folder.

    A batch whose sub-folder already holds a completed write (``_SUCCESS``) is
    skipped, so a replay never writes it twice.  A sub-folder without that
    marker is this sink's own unfinished attempt at the batch and is replaced.
    """

    def write(df: DataFrame, batch_id: int) -> None:
        target = f"{folder}/batch_id={batch_id}"
        if exists(df.sparkSession, f"{target}/_SUCCESS"):
            return
        packed = {"compression": "zstd"} if fmt == "parquet" else {}
        df.write.mode("overwrite").format(fmt).options(**packed).save(target)

    return write


def read_batches(spark: SparkSession, folder: str, schema) -> DataFrame:
    """All micro-batches a ``batch_writer`` sink holds (empty when none)."""
    if not subfolders(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def run_until_caught_up(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` query to process everything and stop."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {err}")
    return query


def state_table(spark: SparkSession, checkpoint: str, key_fields: list[str]) -> DataFrame:
    """The current state of a stateful operator as a table (read-only).

    Finds the operator whose state key has exactly ``key_fields`` and returns
    its keys and values flattened.  Reads the last committed micro-batch and
    changes neither the state nor the stream's position.
    """
    operators = spark.read.format("state-metadata").load(checkpoint).select("operatorId").distinct().orderBy("operatorId")
    for row in operators.collect():
        st = spark.read.format("statestore").option("operatorId", row["operatorId"]).load(checkpoint)
        names = [f.name for f in st.schema["key"].dataType.fields]
        if names == key_fields:
            return st.select("key.*", "value.*")
    raise ValueError(f"no state keyed by {key_fields} under {checkpoint}")
