"""Per-device telemetry features kept up to date from a stream of readings.

Readings arrive as Parquet files in a folder (any number, in arrival order).
The stream drops exact repeats, aggregates per device, and writes every
micro-batch's changed devices to a change table; the current features are the
latest change per device. Everything that must survive a restart lives under
the caller's checkpoint folder and output folder:

* Spark's state store (RocksDB, on local executor disk with snapshots in the
  checkpoint folder) holds the seen ``(node_id, timestamp)`` keys and the running
  sums per device, partitioned across ``spark.sql.shuffle.partitions`` tasks,
  so no device and no key set is gathered in one place.
* The offset log in the checkpoint folder records which files each batch read,
  so a restarted query resumes after the last committed batch.
* Each batch writes to ``changes/batch_id=N``, replacing that folder on a retry,
  so a batch that is re-run after a failure is not counted twice.

Late rows of any delay are counted: there is no watermark, so the key state
grows with the number of distinct readings. That is the price of exactness
for a table whose rows can arrive arbitrarily late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

READING_SCHEMA = T.StructType([
    T.StructField("node_id", T.StringType()),
    T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("received_at", T.TimestampNTZType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("voltage_v", T.DoubleType()),
    T.StructField("current_a", T.DoubleType()),
    T.StructField("power_w", T.DoubleType()),
    T.StructField("brightness_pct", T.DoubleType()),
    T.StructField("road_type", T.StringType()),
    T.StructField("fault_label", T.StringType()),
])

FEATURE_COLUMNS = ["node_id", "n_readings", "avg_v", "std_v", "avg_p", "std_p", "on_ratio", "cv_p"]
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _zero_if_undefined(c: F.Column) -> F.Column:
    return F.coalesce(F.when(~F.isnan(c), c), F.lit(0.0))


def running_features(readings: DataFrame, on_watts: float = 5.0) -> DataFrame:
    """The streaming plan: exact repeats dropped on the device and time key,
    then one decomposable aggregate per device."""
    unique = readings.dropDuplicates(["node_id", "timestamp"])
    g = unique.groupBy("node_id").agg(
        F.count(F.lit(1)).alias("n_readings"),
        F.avg("voltage_v").alias("_avg_v"), F.stddev_samp("voltage_v").alias("_std_v"),
        F.avg("power_w").alias("_avg_p"), F.stddev_samp("power_w").alias("_std_p"),
        F.count_if(F.col("power_w") > on_watts).alias("_on"),
    )
    return g.select(
        "node_id", "n_readings",
        _zero_if_undefined(F.col("_avg_v")).alias("avg_v"),
        _zero_if_undefined(F.col("_std_v")).alias("std_v"),
        _zero_if_undefined(F.col("_avg_p")).alias("avg_p"),
        _zero_if_undefined(F.col("_std_p")).alias("std_p"),
        (F.col("_on") / F.col("n_readings")).alias("on_ratio"),
        (_zero_if_undefined(F.col("_std_p")) / (_zero_if_undefined(F.col("_avg_p")) + F.lit(1e-6))).alias("cv_p"),
    )


def start_feature_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                         files_per_batch: int | None = None, available_now: bool = True,
                         processing_time: str | None = None, bytes_per_batch: int | None = None) -> StreamingQuery:
    """Start (or resume from ``checkpoint``) the feature stream over the Parquet
    files under ``source``, writing changed devices to ``output``.

    With ``available_now`` the query consumes everything present and stops;
    otherwise it polls every ``processing_time``. Either ``files_per_batch`` or
    ``bytes_per_batch`` bounds the size of each micro-batch.
    Every batch saves the state of all partitions, so many small files are
    better taken by bytes.
    """
    if not spark.conf.get("spark.sql.streaming.stateStore.providerClass", None):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_STORE)
    reader = spark.readStream.schema(READING_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    stream = running_features(reader.parquet(source))
    changes = f"{output.rstrip('/')}/changes"

    def write_changes(batch: DataFrame, batch_id: int) -> None:
        (batch.write.mode("overwrite").parquet(f"{changes}/batch_id={batch_id}"))

    writer = (stream.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(write_changes))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_features(spark: SparkSession, output: str) -> DataFrame:
    """The latest change per device from the change table: the features after
    every committed batch."""
    changes = spark.read.parquet(f"{output.rstrip('/')}/changes")
    latest = changes.groupBy("node_id").agg(
        F.max_by(F.struct(*[c for c in FEATURE_COLUMNS if c != "node_id"]), "batch_id").alias("f"))
    return latest.select("node_id", *[F.col(f"f.{c}").alias(c) for c in FEATURE_COLUMNS if c != "node_id"])


def compact_features(spark: SparkSession, output: str, table: str) -> DataFrame:
    """Write the current features as a plain Parquet table at ``table`` and
    return it read back."""
    current_features(spark, output).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table)
