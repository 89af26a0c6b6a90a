"""Session-level helpers: where durable job outputs live."""

from __future__ import annotations

import uuid
import zlib

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Jobs that write tables (snapshots, logs, quarantines, exports) put them under
    this folder so that every executor can read them back and a lost executor
    does not lose them. The setting is read, never invented.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder "
            "(HDFS, S3, a network mount) before running jobs that write tables"
        )
    return base.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder for one job's tables below :func:`shared_dir`."""
    return "/".join([shared_dir(spark), "tessera", *parts])


def output_dir(spark: SparkSession, folder: str, *parts: str) -> str:
    """Where a job over the tables in ``folder`` keeps an output table.

    The name holds a checksum of ``folder``: a run over other tables never
    overwrites what an earlier result still reads.
    """
    return job_dir(spark, *parts, f"{zlib.crc32(folder.rstrip('/').encode()):08x}")


def fresh_dir(spark: SparkSession, *parts: str) -> str:
    """A new, unique folder below :func:`job_dir` for one run."""
    return job_dir(spark, *parts, uuid.uuid4().hex)


def cut_lineage(df):
    """Reliable checkpoint: materialise ``df`` to the shared checkpoint folder.

    Iterative jobs call this between steps so plans do not grow without bound
    and a lost executor recomputes from the checkpoint, not from the scan.
    """
    spark = df.sparkSession
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir(spark))
    # Writing a reliable checkpoint recomputes its input unless the input is
    # persisted; keep it for the duration of the write only.
    staged = df.persist()
    try:
        return staged.checkpoint(eager=True)
    finally:
        staged.unpersist()
