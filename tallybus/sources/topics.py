"""Topics as folders of Parquet files.

A topic is an append-only folder of records ``(seq, key, value, ...)``.
``seq`` is the record's position in the topic log and identifies it; a landed
dump may hold the same record twice (redelivery), always as an exact copy.

Publishing appends with a batch writer; a streaming file sink owns its folder
through a ``_spark_metadata`` log and readers ignore files it did not log, so a
batch append into such a folder would be silently invisible.  ``publish``
therefore refuses those folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallybus.sources.files import exists


def distinct_records(df: DataFrame, *cols: str, id_col: str = "seq") -> DataFrame:
    """One row per record: rows sharing ``id_col`` are copies and collapse.

    Copies of a record are identical in every column, so a plain ``distinct``
    over the id and the wanted columns leaves exactly one row per id.  Projecting
    first keeps the shuffle to the columns the job reads, and ``distinct`` plans
    as a hash aggregate (``dropDuplicates`` would plan a sort-based one, since
    it carries the other columns through ``first``).
    """
    wanted = [id_col] + [c for c in (cols or df.columns) if c != id_col]
    return df.select(*wanted).distinct()


def _is_stream_owned(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder.rstrip('/')}/_spark_metadata")


def publish(df: DataFrame, folder: str, id_col: str = "seq", prepare=None) -> None:
    """Append records to a topic folder, never storing an ``id_col`` twice.

    Records whose id the folder already holds are skipped (an anti-join against
    the folder's ids), so re-running a publish after a failure appends nothing
    twice.  A folder owned by a streaming writer is refused.

    ``prepare`` (DataFrame -> DataFrame) runs after the dedupe and the
    anti-join, in the writing stage.  Values that differ on every evaluation
    (random ids, clocks) belong there: no shuffle follows them, so a recomputed
    stage can never hand one record two different values.
    """
    spark = df.sparkSession
    if exists(spark, folder) and _is_stream_owned(spark, folder):
        raise ValueError(f"{folder} is owned by a streaming writer; publish to another folder")
    fresh = distinct_records(df, id_col=id_col)
    if exists(spark, folder):
        try:
            held = spark.read.parquet(folder).select(id_col)
        except Exception:  # an existing but empty folder has no files to read
            held = None
        if held is not None:
            fresh = fresh.join(held, on=id_col, how="left_anti")
    if prepare is not None:
        fresh = prepare(fresh)
    fresh.write.mode("append").parquet(folder)


def scan_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Read a whole topic folder as a batch."""
    return spark.read.parquet(folder)
