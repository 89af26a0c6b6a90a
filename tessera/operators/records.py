"""Rule-based checks on application records: field validation, document
checklists, masking, facets, cascading domains and rendered notices.

Everything is a column expression over one row (higher-order functions for
the array fields), so these operators never shuffle and also run on streams.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.scalars import mask_identifier, parse_number, trim_ws

# Required documents per mutation type, in checklist order.
REQUIRED_DOCUMENTS = {
    "sale": ["Sale Deed", "RTC Copy", "Identity Card", "Latest Tax Receipt"],
    "inheritance": ["Death Certificate", "Legal Heir Certificate", "RTC Copy", "Identity Card"],
    "gift": ["Gift Deed", "RTC Copy", "Identity Card"],
    "partition": ["Partition Deed", "RTC Copy", "Identity Card"],
    "court order": ["Certified Court Order", "RTC Copy", "Identity Card"],
    "khatha change": ["Khatha Certificate", "RTC Copy", "Identity Card"],
    "land conversion": ["Conversion Order", "RTC Copy", "Tax Receipt"],
}
DEFAULT_DOCUMENTS = ["RTC Copy", "Identity Card"]

# Notice templates per (mutation type, language); "*" is any type.
NOTICE_TEMPLATES = {
    ("sale", "en"): "Application {app_id}: the sale of survey {survey_no} in {village} to {buyer_name} "
                    "has been received for {applicant_name}.",
    ("inheritance", "en"): "Application {app_id}: the inheritance claim of {applicant_name} on survey "
                           "{survey_no} in {village} has been received.",
    ("gift", "en"): "Application {app_id}: the gift of survey {survey_no} in {village} to {buyer_name} "
                    "has been received.",
    ("*", "en"): "Application {app_id} ({mutation_type}) from {applicant_name} for survey {survey_no} in "
                 "{village}, {district} has been received.",
    ("sale", "kn"): "ಅರ್ಜಿ {app_id}: {village} ಗ್ರಾಮದ ಸರ್ವೆ {survey_no} ಮಾರಾಟ ಅರ್ಜಿಯನ್ನು ಸ್ವೀಕರಿಸಲಾಗಿದೆ.",
    ("*", "kn"): "ಅರ್ಜಿ {app_id} ಸ್ವೀಕರಿಸಲಾಗಿದೆ.",
}
NOTICE_FIELDS = ["app_id", "applicant_name", "mutation_type", "survey_no", "village", "district", "buyer_name"]


def _t(c: str) -> Column:
    return trim_ws(F.col(c))


def _blank(c: Column) -> Column:
    return c.isNull() | (c == "")


def mutation_errors(df: DataFrame) -> Column:
    """Sorted field names failing their rule; at most one error per field."""
    mtype = F.lower(_t("mutation_type"))
    needs_parties = mtype.isin("sale", "gift")
    area = parse_number(_t("land_area"))
    checks = [
        ("aadhaar", ~F.coalesce(_t("aadhaar").rlike(r"^[0-9]{12}$"), F.lit(False))),
        ("applicant_name", F.coalesce(F.length(_t("applicant_name")) < 3, F.lit(True))),
        ("buyer_name", needs_parties & _blank(_t("buyer_name"))),
        ("district", _blank(_t("district"))),
        ("land_area", ~F.coalesce(area.between(0.01, 9999), F.lit(False))),
        ("mobile", ~F.coalesce(_t("mobile").rlike(r"^[6-9][0-9]{9}$"), F.lit(False))),
        ("mutation_type", _blank(_t("mutation_type"))),
        ("seller_name", needs_parties & _blank(_t("seller_name"))),
        ("survey_no", F.coalesce(F.length(_t("survey_no")) < 2, F.lit(True))),
        ("taluk", _blank(_t("taluk"))),
        ("village", _blank(_t("village"))),
    ]
    return F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks]))


def document_warnings(docs: Column) -> Column:
    has_doc = F.exists(F.coalesce(docs, F.array().cast("array<string>")), lambda d: F.length(trim_ws(d)) > 0)
    return F.when(has_doc, F.array().cast("array<string>")).otherwise(F.array(F.lit("no_documents")))


def validate_mutations(df: DataFrame) -> DataFrame:
    """Adds ``errors``, ``warnings`` and ``is_valid``."""
    return (df.withColumn("errors", mutation_errors(df))
            .withColumn("warnings", document_warnings(F.col("uploaded_docs")))
            .withColumn("is_valid", F.size("errors") == 0))


def _str_map(d: dict) -> Column:
    return F.create_map(*[x for k, v in d.items() for x in (F.lit(k), F.lit(v))])


def document_checklist(df: DataFrame, requirements: dict[str, list[str]] = REQUIRED_DOCUMENTS,
                       default: Sequence[str] = DEFAULT_DOCUMENTS) -> DataFrame:
    """Required documents present and missing per application, percent met and completeness.

    A requirement is met when it contains, or is contained in, a non-blank
    uploaded name, ignoring case and surrounding space.
    """
    req_map = F.create_map(*[x for k, v in requirements.items()
                             for x in (F.lit(k), F.array(*[F.lit(r) for r in v]))])
    reqs = F.coalesce(F.element_at(req_map, F.lower(trim_ws(F.col("mutation_type")))),
                      F.array(*[F.lit(r) for r in default]))
    docs = F.transform(F.filter(F.coalesce(F.col("uploaded_docs"), F.array().cast("array<string>")),
                                lambda d: F.length(trim_ws(d)) > 0), lambda d: F.lower(trim_ws(d)))

    def met(r: Column) -> Column:
        lr = F.lower(r)
        return F.exists(F.col("_docs"), lambda d: (F.instr(d, lr) > 0) | (F.instr(lr, d) > 0))

    staged = df.select("app_id", reqs.alias("_reqs"), docs.alias("_docs"))
    present = F.filter("_reqs", met)
    missing = F.filter("_reqs", lambda r: ~met(r))
    out = staged.select("app_id", present.alias("present"), missing.alias("missing"), F.size("_reqs").alias("_n"))
    return out.select("app_id", "present", "missing",
                      F.floor(F.lit(100) * F.size("present") / F.col("_n")).cast("int").alias("pct"),
                      (F.size("missing") == 0).alias("complete"))


def facet_filter(df: DataFrame, facets: dict[str, tuple[str, object]]) -> DataFrame:
    """AND of optional facets ``{column: (kind, value)}``.

    Kinds: ``equals``, ``in``, ``iequals`` (ignoring case) and ``icontains``.
    A value of ``All``, empty or None disables its facet; nulls never pass.
    """
    cond = F.lit(True)
    for col, (kind, value) in facets.items():
        if value is None or value == "All" or value == "" or value == []:
            continue
        c = F.col(col)
        if kind == "equals":
            f = c == F.lit(value)
        elif kind == "in":
            f = c.isin(list(value))
        elif kind == "iequals":
            f = F.lower(c) == F.lower(F.lit(value))
        elif kind == "icontains":
            f = F.lower(c).contains(str(value).lower())
        else:
            raise ValueError(f"unknown facet kind {kind!r}")
        cond = cond & F.coalesce(f, F.lit(False))
    return df.where(cond)


def distinct_domain(df: DataFrame, child: str, parent: str, level: str) -> DataFrame:
    """Sorted distinct ``child`` values per ``parent`` (nulls skipped)."""
    return (df.where(F.col(child).isNotNull() & F.col(parent).isNotNull())
            .groupBy(F.col(parent).alias("parent"))
            .agg(F.array_sort(F.collect_set(child)).alias("values"))
            .select(F.lit(level).alias("level"), "parent", "values"))


def render_notices(df: DataFrame, lang: str | Column = "en", templates: dict = NOTICE_TEMPLATES,
                   fields: Sequence[str] = NOTICE_FIELDS) -> DataFrame:
    """A notice per row: template by (type, language), else (type, English),
    else the generic template in the language, else the generic English one."""
    tmap = _str_map({f"{k[0]}|{k[1]}": v for k, v in templates.items()})
    lang_col = F.lit(lang) if isinstance(lang, str) else lang
    mtype = F.lower(trim_ws(F.col("mutation_type")))
    chosen = F.coalesce(
        F.element_at(tmap, F.concat_ws("|", mtype, lang_col)),
        F.element_at(tmap, F.concat_ws("|", mtype, F.lit("en"))),
        F.element_at(tmap, F.concat_ws("|", F.lit("*"), lang_col)),
        F.element_at(tmap, F.lit("*|en")),
    )
    text = chosen
    for f in fields:
        text = F.replace(text, F.lit("{" + f + "}"), F.coalesce(F.col(f).cast("string"), F.lit("-")))
    return df.select("app_id", lang_col.alias("lang"), text.alias("notice"))


def masked(df: DataFrame, column: str = "aadhaar") -> Column:
    return mask_identifier(F.col(column))
