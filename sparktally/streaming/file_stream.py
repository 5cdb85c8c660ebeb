"""Incremental ingestion of dropped CSV post files.

New files under a drop folder are picked up by the file stream source
(as lines, numbered per file without reading any file whole),
which records every file it has taken in its checkpoint, so each file is
parsed once even across restarts. Each micro-batch is parsed with the same
rules as the batch reader (line states, records, quarantine) and written
into a folder named for its batch id; a batch that is re-run after a
failure overwrites its own folder, so nothing is added twice.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparktally.sources.post_csv import (
    RECORD_COLUMNS,
    REJECT_COLUMNS,
    number_lines,
    parse_post_lines,
    text_lines,
)


def _relative(lines: DataFrame, root: str) -> DataFrame:
    """Name each line's file relative to the drop folder ``root``."""
    root = re.sub(r"^[a-z0-9]+:(//[^/]*)?", "", root).rstrip("/") + "/"
    # File paths come as URLs; a plus sign in them is a plus sign, not a space.
    path = F.url_decode(F.replace(F.col("source_file"), F.lit("+"), F.lit("%2B")))
    at = F.instr(path, root)
    return lines.withColumn("source_file", F.when(at > 0, path.substr(at + len(root), F.length(path))).otherwise(path))


def ingest_csv_drop_folder(spark: SparkSession, drop: str, folder: str,
                           files_per_trigger: int | None = None) -> DataFrame:
    """Parse every new CSV file under ``drop`` once into ``folder``/records and
    ``folder``/quarantine; return the records table."""
    reader = spark.readStream.option("recursiveFileLookup", True).option("path", drop)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    files = text_lines(reader)

    def write(batch: DataFrame, batch_id: int) -> None:
        lines = _relative(number_lines(batch), drop).persist()
        parsed = parse_post_lines(lines).persist()
        parsed.where(F.col("reason").isNull()).select(*RECORD_COLUMNS).write.mode("overwrite").parquet(
            f"{folder}/records/batch={batch_id}"
        )
        parsed.where(F.col("reason").isNotNull()).select(*REJECT_COLUMNS).write.mode("overwrite").parquet(
            f"{folder}/quarantine/batch={batch_id}"
        )
        parsed.unpersist()
        lines.unpersist()

    query = (
        files.writeStream.foreachBatch(write)
        .option("checkpointLocation", f"{folder}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return spark.read.parquet(f"{folder}/records").select(*RECORD_COLUMNS)
