"""Arriving CSV extracts as a stream, appended exactly once to the raw table.

The extracts table (or a landing folder of such tables) is read with
Structured Streaming's file source, each micro-batch is parsed with the same
JVM-side parser as the batch load, and the records go to a Parquet file sink.
The sink's commit log makes the output exactly-once: a restarted query
resumes from its checkpoint, redoes an unfinished batch and never exposes a
record twice. Files are picked up whatever their ``arrived_at``, so a late
file is still loaded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendlake.sources.csv_extracts import EXTRACT_COLUMNS, parse_extracts


def start_extract_stream(spark: SparkSession, source: str, schema, output: str, checkpoint: str,
                         files_per_trigger: int = 1, available_now: bool = True):
    """Start the ingest query; returns the running ``StreamingQuery``."""
    stream = (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .parquet(source)
    )
    records = parse_extracts(stream.select("file_name", "arrived_at", "content")).select(
        "file_name", "rec_no", "arrived_at", *EXTRACT_COLUMNS
    )
    writer = records.writeStream.format("parquet").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(output)


def streamed_records(spark: SparkSession, output: str) -> DataFrame:
    """Committed records of the sink (the commit log hides unfinished batches)."""
    return spark.read.parquet(output).select("file_name", "rec_no", *EXTRACT_COLUMNS)
