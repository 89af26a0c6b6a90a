"""The six scores of a small table with known faults, worked out by hand."""

from __future__ import annotations

import pytest
from tessera.plans.quality import quality_issues


def test_price_feed_has_reports_outside_their_own_range(spark, sf001):
    found = {(r["dimension"], r["column_name"]): r["affected_rows"] for r in quality_issues(spark, sf001).collect()}
    assert found[("integrity", "price_order")] > 0
