"""Column expressions shared by the operators.

Everything here maps a ``Column`` to a ``Column`` with built-in Spark
functions, so it stays inside whole-stage code generation, triggers no action
and works on streaming DataFrames too.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text tokens that mean "no value" in received files, compared after trimming
# and lower-casing. The empty string is also missing.
SENTINELS = ["?", "n/a", "n.a.", "na", "null", "nil", "-", "--", "none", "nan", "missing"]

# Tokens read as true and false by boolean coercion (trimmed, lower-cased).
TRUE_TOKENS = ["1", "1.0", "true", "yes", "y", "t"]
FALSE_TOKENS = ["0", "0.0", "false", "no", "n", "f"]
BOOLEAN_TOKENS = ["1", "0", "true", "false", "yes", "no", "y", "t", "n", "f"]

PLAIN_NUMBER = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Remove surrounding white space, including tabs and Unicode spaces."""
    return F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", "")


def null_if_sentinel(c: str | Column, tokens: Sequence[str] = SENTINELS) -> Column:
    """Trim, then map empty text and sentinel tokens (any case) to null."""
    t = trim_ws(c)
    return F.when((t == "") | F.lower(t).isin(list(tokens)), F.lit(None).cast("string")).otherwise(t)


def is_plain_number(c: str | Column) -> Column:
    """True when the text is a plain decimal number: sign, digits, fraction."""
    return col_of(c).rlike(PLAIN_NUMBER)


def parse_number(c: str | Column) -> Column:
    """Plain decimal text to double; anything else to null.

    ``try_cast`` alone would accept ``inf``, ``nan`` or ``1d``; the regex guard
    keeps only what a person would read as a number.
    """
    x = col_of(c)
    return F.when(is_plain_number(x), x.try_cast("double"))


def parse_money(c: str | Column, strip: str = r"[$,\s]") -> Column:
    """Money text to double after removing currency signs, commas and spaces."""
    return parse_number(F.regexp_replace(col_of(c), strip, ""))


def parse_day_first_date(c: str | Column) -> Column:
    """Day-first text dates to ``DateType``.

    Accepted: ``dd/mm/yyyy``, ``dd-mm-yyyy``, ``dd/mm/yy`` and ISO
    ``yyyy-mm-dd``. Impossible days or months give null.
    """
    t = trim_ws(c)
    return (
        F.when(t.rlike(r"^\d{2}/\d{2}/\d{4}$"), F.try_to_date(t, "dd/MM/yyyy"))
        .when(t.rlike(r"^\d{2}-\d{2}-\d{4}$"), F.try_to_date(t, "dd-MM-yyyy"))
        .when(t.rlike(r"^\d{2}/\d{2}/\d{2}$"), F.try_to_date(t, "dd/MM/yy"))
        .when(t.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(t, "yyyy-MM-dd"))
    )


def coerce_boolean(c: str | Column) -> Column:
    """Yes/no style text to 1 or 0; everything else, null included, to null."""
    t = F.lower(trim_ws(col_of(c).cast("string")))
    return (
        F.when(t.isin(TRUE_TOKENS), F.lit(1))
        .when(t.isin(FALSE_TOKENS), F.lit(0))
        .otherwise(F.lit(None).cast("int"))
    )


def band(c: str | Column, thresholds: Sequence[tuple[str, float, object]], default) -> Column:
    """Value of the first threshold met.

    ``thresholds`` is a list of ``(op, bound, value)`` with ``op`` one of
    ``>=``, ``>``, ``<=``, ``<``; rows meeting none get ``default``.
    """
    x = col_of(c)
    ops = {">=": x.__ge__, ">": x.__gt__, "<=": x.__le__, "<": x.__lt__}
    expr = None
    for op, bound, value in thresholds:
        cond = ops[op](F.lit(bound))
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def severity(pct: str | Column, high: float, medium: float | None) -> Column:
    """High / Medium / Low by strict cut-offs on a percentage."""
    x = col_of(pct)
    e = F.when(x > high, F.lit("High"))
    if medium is not None:
        e = e.when(x > medium, F.lit("Medium"))
    return e.otherwise(F.lit("Low"))


def mask_identifier(c: str | Column, keep: int = 4, prefix: str = "XXXX-XXXX-") -> Column:
    """``XXXX-XXXX-`` followed by the last ``keep`` characters, null kept."""
    x = col_of(c)
    return F.when(x.isNotNull(), F.concat(F.lit(prefix), F.right(x, F.lit(keep))))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, null when den is zero or null."""
    return F.try_divide(col_of(num), col_of(den))
