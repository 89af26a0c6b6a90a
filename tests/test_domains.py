import re

import pytest
from tessera.plans import land as LD
from tests.oracle import duck


def test_document_checklist(spark, sf01):
    rows = LD.document_checklist(spark, sf01).collect()
    for r in rows:
        assert r["complete"] == (len(r["missing"]) == 0)
        n = len(r["present"]) + len(r["missing"])
        assert r["pct"] == (100 * len(r["present"])) // n


def test_intake_rerun_is_stable(spark, sf001):
    a = LD.mutation_intake_job(spark, sf001).collect()
    b = LD.mutation_intake_job(spark, sf001).collect()
    assert sorted(a) == sorted(b)


def test_notices_fall_back(spark, sf001):
    n = LD.render_notices(spark, sf001).collect()
    assert all(r["notice"] and "{" not in r["notice"] for r in n)


def test_processing_estimates(spark, sf001):
    got = {r.app_id: r for r in LD.mutation_processing_estimate(spark, sf001).collect()}
    times = {}
    for r in duck("SELECT * FROM processing_times", sf001).itertuples():
        kind, days, office = (str(v).strip() if isinstance(v, str) else "" for v in (r.mutation_type, r.processing_days, r.authority))
        if kind and office and re.fullmatch("[0-9]{1,4}", days):
            times.setdefault(kind.lower(), []).append((-int(days), office))
    asked = duck("SELECT app_id, mutation_type FROM mutation_requests", sf001)
    assert len(got) == len(asked) and times
    for app, kind in asked.itertuples(index=False):
        known = times.get(kind.strip().lower()) if isinstance(kind, str) else None
        days, office = min(known) if known else (-30, "Tahsildar Office")
        assert (got[app].processing_days, got[app].authority, got[app].is_default) == (-days, office, not known)
