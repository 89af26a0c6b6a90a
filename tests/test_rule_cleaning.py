"""Cleaning by rules against the same rules in pandas."""

from __future__ import annotations

import pandas as pd
import pytest

from tessera.operators import rule_cleaning
from tessera.operators.rule_cleaning import clean_by_rules
from tessera.plans import quality as Q
from tests.oracle import duck


def plain_steps(df: pd.DataFrame):
    clamped, steps = set(), []
    while True:
        before, text = len(df), [c for c in df if df[c].dropna().map(lambda v: isinstance(v, str)).all() and df[c].notna().any()]
        numbers = [c for c in df if pd.api.types.is_numeric_dtype(df[c])]
        if df.duplicated().any():
            df = df.drop_duplicates()
            steps.append(("remove_duplicates", None, before, len(df), 0))
            continue
        for c in text:
            counts = df[c].value_counts().reset_index().set_axis(["raw", "n"], axis=1).sort_values(["n", "raw"], ascending=[False, True])
            usual = counts.groupby(counts.raw.str.strip().str.lower()).raw.transform("first")
            new = df[c].map(dict(zip(counts.raw, usual)))
            if changed := int((new != df[c])[df[c].notna()].sum()):
                df = df.assign(**{c: new})
                steps.append(("normalize_categories", c, before, before, changed))
                break
        else:
            for c in df:
                if 0 < (n := int(df[c].isna().sum())) < before:
                    if c in numbers:
                        action, value = "median_imputation", df[c].median()
                    elif n > before / 2:
                        action, value = "fill_placeholders", "Unknown"
                    else:
                        action, value = "mode_imputation", df[c].mode()[0]
                    df = df.assign(**{c: df[c].fillna(value)})
                    steps.append((action, c, before, before, n))
                    break
            else:
                for c in (c for c in numbers if c not in clamped):
                    q1, q3 = df[c].quantile([0.25, 0.75])
                    new = df[c].clip(q1 - 3 * (q3 - q1), q3 + 3 * (q3 - q1))
                    if changed := int((new != df[c])[df[c].notna()].sum()):
                        df = df.assign(**{c: new})
                        clamped.add(c)
                        steps.append(("clamp_iqr_outliers", c, before, before, changed))
                        break
                else:
                    return steps


def rows_of(steps):
    return [(s.action, s.column, s.rows_before, s.rows_after, s.cells_changed) for s in steps]


def test_temperature_table(spark, sf001):
    got = [(r.action, r.column_name, r.rows_before, r.rows_after, r.cells_changed) for r in Q.auto_clean_steps(spark, sf001).orderBy("step").collect()]
    assert got == plain_steps(duck("SELECT * FROM surface_temps", sf001)) and len(got) > 4


@pytest.mark.parametrize("sent", [rule_cleaning.SENT_BYTES, 0])
def test_all_rules_and_lost_rows(spark, monkeypatch, sent):
    monkeypatch.setattr(rule_cleaning, "SENT_BYTES", sent)
    rows = [(f"k{i}", [" Red", "red", "red", "BLUE", None][i % 5], None if i % 4 else "note", float(i % 7) if i % 9 else None, None) for i in range(80)]
    rows += [("k1", "red", None, 1e6, None)] * 3
    schema = "id string, colour string, note string, size double, empty string"
    df = spark.createDataFrame(rows, schema)
    _, steps = clean_by_rules(df)
    assert rows_of(steps) == plain_steps(pd.DataFrame(rows, columns=["id", "colour", "note", "size", "empty"]))
    # Repeats that are over a fifth of the rows look like a mistake: the step is undone.
    kept, steps = clean_by_rules(df.union(df))
    assert steps == [] and kept.count() == 2 * len(rows)
    assert clean_by_rules(df.limit(0))[1] == []
