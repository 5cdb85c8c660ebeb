"""Where jobs keep tables, checkpoints and stream progress.

Jobs that cut lineage or write intermediate tables use the shared folder that
the cluster names in ``spark.checkpoint.dir``. Each run takes a fresh,
uniquely named sub-folder there, so concurrent runs never collide and no
job ever removes a path it did not create.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from the session (``spark.checkpoint.dir``). Only a
    single-machine session (``local`` master) without one gets a fresh
    folder under the machine's temporary directory; on a cluster an unset
    folder is an error, since executors could not share a local path.
    """
    sc = spark.sparkContext
    folder = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="sparktally-")
        sc.setCheckpointDir(folder)
        folder = sc.getCheckpointDir() or folder
    return folder.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared folder for one run of ``name``."""
    return f"{shared_folder(spark)}/sparktally/{name}/{uuid.uuid4().hex}"


def table_path(base: str, name: str) -> str:
    """Path of the parquet table ``name`` inside a data folder."""
    return f"{base.rstrip('/')}/{name}.parquet"


def save_freed(rows: DataFrame, path: str, tasks: int = 1) -> DataFrame:
    """Save ``rows`` as a parquet table, delete the shuffle files this took at once, and return the saved rows.

    Otherwise they stay until the driver happens to collect its garbage, and those of a long loop pile up.
    Each shuffle is cut into ``tasks`` parts at least, so that those of a large table need not grow with it.
    """
    spark = rows.sparkSession
    cleanup, parts = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "spark.sql.shuffle.partitions"
    before = {cleanup: spark.conf.get(cleanup, "false"), parts: spark.conf.get(parts)}
    spark.conf.set(cleanup, "true")
    spark.conf.set(parts, str(max(tasks, int(before[parts]))))
    try:
        rows.write.parquet(path)
    finally:
        for setting, value in before.items():
            spark.conf.set(setting, value)
    return spark.read.parquet(path)


def append_batch(rows: DataFrame, table: str, batch: str) -> None:
    """Add the rows of one named batch to the parquet ``table`` (a folder with a ``batch`` column).

    A batch that was saved completely is not written again, so a repeated run changes nothing.
    """
    spark = rows.sparkSession
    folder = f"{table}/batch={batch}"
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    if not done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done):
        rows.write.mode("append").parquet(folder)
