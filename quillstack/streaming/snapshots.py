"""Streaming ingestion of snapshot files.

Every micro-batch of files becomes one batch of the stored tables, so a restart
writes only what has landed since. A micro-batch that is replayed after a
failure finds its batch committed and leaves it. The tables are merged in
arrival order when read, so they do not depend on batch boundaries, on the
order files were processed, or on restarts.

Two sources are supported: a landing folder of real files (``binaryFile``,
non-recursive, ``tabs*.json`` only; producers must write unique names
atomically, since a stream never re-reads a path it has seen) and a folder of
landed file records in Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quillstack.plans.stored_tables import store_snapshots
from quillstack.schemas import SNAPSHOT_FILE
from quillstack.sources.snapshot_files import (ARRIVAL_ORDER, DEFAULT_LANDING, DEFAULT_NAME_GLOB, eligible_files,
                                               landing_records)
from quillstack.sources.store_io import has_batch
from quillstack.streaming.mail import micro_batch_name


def snapshot_file_stream(spark: SparkSession, landing_dir: str, name_glob: str = DEFAULT_NAME_GLOB,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed snapshot files of a real folder as a stream of file records."""
    reader = spark.readStream.format("binaryFile").option("pathGlobFilter", name_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return landing_records(reader.load(landing_dir))


def snapshot_record_stream(spark: SparkSession, records_dir: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed file records (Parquet pages of ``file_id, path, modified_at, content``)."""
    reader = spark.readStream.schema(SNAPSHOT_FILE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(records_dir)


def start_snapshot_ingest(records: DataFrame, root: str, checkpoint: str,
                          landing: str = DEFAULT_LANDING, available_now: bool = True,
                          processing_time: str | None = None) -> StreamingQuery:
    """Start storing the eligible files of a record stream in the store at ``root``."""
    def store(files: DataFrame, batch_id: int) -> None:
        name = micro_batch_name(checkpoint, batch_id)
        if not has_batch(files.sparkSession, root, name):
            store_snapshots(eligible_files(files, landing).dropDuplicates(list(ARRIVAL_ORDER)), root, name)

    writer = records.writeStream.foreachBatch(store).option("checkpointLocation", checkpoint)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
