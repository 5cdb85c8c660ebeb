"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparktally.storage import run_folder, table_path

#: Bytes of text that a worker turns into Python objects or arrays at a time.
TEXT_AT_ONCE = 4 << 20
#: Rows that a worker puts into one record batch.
ROWS_AT_ONCE = 1024


def documents(spark, folder: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(table_path(folder, "documents"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back, so later steps never recompute it."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def parts(
    batches: Iterable[pa.RecordBatch], text_column: str | int, size: int = TEXT_AT_ONCE
) -> Iterator[pa.RecordBatch]:
    """The same rows in record batches of about ``size`` bytes of text; a longer text comes alone."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(text_column)), 0).to_numpy(zero_copy_only=False) + 8)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
            yield batch.slice(start, end - start)
            start = end


def crc_fold(id_column: str, folds: int) -> Column:
    """Stable fold of a row: CRC-32 of its id written as text, modulo ``folds`` (null for no id)."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def record_batches(rows: Iterable[tuple], schema: pa.Schema, size: int = ROWS_AT_ONCE) -> Iterator[pa.RecordBatch]:
    """The tuples ``rows`` as record batches of ``size`` rows."""
    rows = iter(rows)
    while held := list(islice(rows, size)):
        yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*held, strict=True), schema.types)), schema=schema)
