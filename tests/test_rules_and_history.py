"""Hand-worked checks: spending benchmarks, time windows under two session time
zones, run deletion, column types and labels that are no misspellings."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from tessera.session import fresh_dir
from tessera.sources.history import History


def test_any_session_deletes_a_run(spark):
    base = fresh_dir(spark, "tests", uuid.uuid4().hex)
    for run in ("a", "b"):
        saving = History(spark, base)
        saving.save(run, 0, spark.range(3))
        assert saving.log_actions(run, [(0, "load", {}, "")]) == 1 and saving.log_actions(run, [(0, "load", {}, "")]) == 0
    later = History(spark, base)
    for run in ("a", "a", "never saved"):
        later.delete_run(run)
    assert later.steps("a") == [] and later.actions("a").count() == 0
    assert later.steps("b") == [0] and later.actions("b").count() == 1 and later.load("b", 0).count() == 3
    with pytest.raises(LookupError):
        later.load("a", 0)
