"""Cleaning history: per-step table snapshots and an append-only action log.

Snapshots are Parquet folders ``<base>/snapshots/<run>/step=<n>``; the log and
the profiles are append-only Parquet tables. Appends are idempotent per
(run, step): rows already logged are anti-joined away before writing, so a
job restarted after a failure neither loses nor repeats a step.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "run_id string, step int, action string, args_json string, reason string, logged_at timestamp"
DELETED_SCHEMA = "run_id string, deleted_at timestamp"
PROFILE_SCHEMA = "run_id string, step int, profile_json string, logged_at timestamp"


class History:
    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base.rstrip("/")

    # Snapshots
    def snapshot_path(self, run: str, step: int) -> str:
        return f"{self.base}/snapshots/{run}/step={int(step)}"

    def save(self, run: str, step: int, df: DataFrame) -> str:
        """Write a run's table at ``step``. The id of a deleted run can't be used again."""
        self._require(run)
        path = self.snapshot_path(run, step)
        df.write.mode("overwrite").parquet(path)
        return path

    def load(self, run: str, step: int) -> DataFrame:
        self._require(run)
        return self.spark.read.parquet(self.snapshot_path(run, step))

    def rollback(self, run: str, step: int) -> DataFrame:
        """The state before ``step``: the snapshot of ``step - 1``."""
        if step <= 0:
            raise ValueError("step 0 is the raw input; there is nothing before it")
        return self.load(run, step - 1)

    def steps(self, run: str) -> list[int]:
        if self.is_deleted(run):
            return []
        jvm = self.spark.sparkContext._jvm
        p = jvm.org.apache.hadoop.fs.Path(f"{self.base}/snapshots/{run}")
        fs = p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
        return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("step="))

    def all_snapshots(self, run: str) -> DataFrame:
        """Every saved step of a run, with its ``step`` number as a column."""
        self._require(run)
        return self.spark.read.parquet(f"{self.base}/snapshots/{run}")

    def delete_run(self, run: str) -> None:
        """Delete a run, whichever session saved it: its snapshots, actions and profiles can't be read any more.

        The deletion is one more appended row, so other runs are not touched, and
        deleting twice changes nothing. The files stay for the store's own
        retention rules to remove.
        """
        if not self.is_deleted(run):
            row = self.spark.createDataFrame([(run,)], "run_id string").withColumn("deleted_at", F.current_timestamp())
            row.write.mode("append").parquet(self.deleted_path)

    @property
    def deleted_path(self) -> str:
        return f"{self.base}/deleted"

    def is_deleted(self, run: str) -> bool:
        return not self._existing(self.deleted_path, DELETED_SCHEMA).where(F.col("run_id") == run).isEmpty()

    def _require(self, run: str) -> None:
        if self.is_deleted(run):
            raise LookupError(f"run {run} was deleted")

    def _kept(self, path: str, schema: str) -> DataFrame:
        return self._existing(path, schema).join(self._existing(self.deleted_path, DELETED_SCHEMA), "run_id", "left_anti")

    # Log
    @property
    def log_path(self) -> str:
        return f"{self.base}/actions"

    @property
    def profile_path(self) -> str:
        return f"{self.base}/profiles"

    def _existing(self, path: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).parquet(path)
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], schema)

    def log_actions(self, run: str, actions: Sequence[tuple[int, str, dict, str]]) -> int:
        """Append ``(step, action, args, reason)`` rows not logged yet for ``run``; returns rows added."""
        new = self.spark.createDataFrame(
            [(run, int(s), a, json.dumps(args, sort_keys=True), reason) for s, a, args, reason in actions],
            "run_id string, step int, action string, args_json string, reason string",
        ).withColumn("logged_at", F.current_timestamp())
        todo = new.join(self._existing(self.log_path, LOG_SCHEMA).select("run_id", "step"), ["run_id", "step"],
                        "left_anti").cache()
        n = todo.count()
        if n:
            todo.write.mode("append").parquet(self.log_path)
        todo.unpersist()
        return n

    def log_profile(self, run: str, step: int, profile: dict) -> int:
        new = self.spark.createDataFrame([(run, int(step), json.dumps(profile, sort_keys=True, default=str))],
                                         "run_id string, step int, profile_json string").withColumn(
            "logged_at", F.current_timestamp())
        todo = new.join(self._existing(self.profile_path, PROFILE_SCHEMA).select("run_id", "step"),
                        ["run_id", "step"], "left_anti").cache()
        n = todo.count()
        if n:
            todo.write.mode("append").parquet(self.profile_path)
        todo.unpersist()
        return n

    def actions(self, run: str | None = None) -> DataFrame:
        df = self._kept(self.log_path, LOG_SCHEMA)
        return df.where(F.col("run_id") == run) if run else df

    def latest_profiles(self) -> DataFrame:
        """The profile of the highest step per run, newest run first."""
        p = self._kept(self.profile_path, PROFILE_SCHEMA)
        return p.groupBy("run_id").agg(F.max("step").alias("step"), F.max_by("profile_json", "step").alias(
            "profile_json"), F.max("logged_at").alias("logged_at")).orderBy(F.desc("logged_at"))
