"""Land-record jobs over ``mutation_requests``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.scalars import mask_identifier, trim_ws
from tessera.operators import records as R
from tessera.session import output_dir
from tessera.sources.tables import read_table


def requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "mutation_requests")


def validate_mutation_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Field errors, document warnings and validity per application."""
    return R.validate_mutations(requests(spark, folder)).select("app_id", "errors", "warnings", "is_valid")


_T = "regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


def _tt(c: str) -> str:
    return _T.format(c=c)


VALIDATE_MUTATION_REQUESTS_SQL = f"""
WITH e AS (SELECT app_id, uploaded_docs, list_filter([
  CASE WHEN NOT coalesce(regexp_full_match({_tt('aadhaar')}, '[0-9]{{12}}'), false) THEN 'aadhaar' END,
  CASE WHEN coalesce(length({_tt('applicant_name')}) < 3, true) THEN 'applicant_name' END,
  CASE WHEN lower({_tt('mutation_type')}) IN ('sale', 'gift') AND coalesce({_tt('buyer_name')}, '') = '' THEN 'buyer_name' END,
  CASE WHEN coalesce({_tt('district')}, '') = '' THEN 'district' END,
  CASE WHEN NOT coalesce(CASE WHEN regexp_full_match({_tt('land_area')}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')
       THEN {_tt('land_area')}::DOUBLE END BETWEEN 0.01 AND 9999, false) THEN 'land_area' END,
  CASE WHEN NOT coalesce(regexp_full_match({_tt('mobile')}, '[6-9][0-9]{{9}}'), false) THEN 'mobile' END,
  CASE WHEN coalesce({_tt('mutation_type')}, '') = '' THEN 'mutation_type' END,
  CASE WHEN lower({_tt('mutation_type')}) IN ('sale', 'gift') AND coalesce({_tt('seller_name')}, '') = '' THEN 'seller_name' END,
  CASE WHEN coalesce(length({_tt('survey_no')}) < 2, true) THEN 'survey_no' END,
  CASE WHEN coalesce({_tt('taluk')}, '') = '' THEN 'taluk' END,
  CASE WHEN coalesce({_tt('village')}, '') = '' THEN 'village' END], lambda x: x IS NOT NULL) AS errors
  FROM mutation_requests)
SELECT app_id, errors,
  CASE WHEN len(list_filter(coalesce(uploaded_docs, []), lambda d: length({_tt('d')}) > 0)) > 0 THEN []::VARCHAR[]
       ELSE ['no_documents'] END AS warnings,
  len(errors) = 0 AS is_valid FROM e
"""


def mutation_intake_job(spark: SparkSession, folder: str) -> DataFrame:
    """Intake: valid applications go to the clean table with masked identity
    numbers, invalid ones to the quarantine table with their errors. Both
    tables are overwritten, so a rerun over the same input gives the same tables."""
    checked = R.validate_mutations(requests(spark, folder)).cache()
    accepted = checked.where("is_valid").drop("errors", "warnings", "is_valid").withColumn(
        "aadhaar", mask_identifier(F.col("aadhaar")))
    quarantined = checked.where(~F.col("is_valid")).drop("is_valid")
    accepted.write.mode("overwrite").parquet(output_dir(spark, folder, "mutation_intake", "accepted"))
    quarantined.write.mode("overwrite").parquet(output_dir(spark, folder, "mutation_intake", "quarantine"))
    return checked.select("app_id", F.when(F.col("is_valid"), "accepted").otherwise("quarantined").alias("status"),
                          F.size("errors").cast("int").alias("n_errors"))


def document_checklist(spark: SparkSession, folder: str) -> DataFrame:
    """Required documents present and missing per application."""
    return R.document_checklist(requests(spark, folder))


def mask_identifiers(spark: SparkSession, folder: str) -> DataFrame:
    """Identity numbers masked to their last four characters."""
    return requests(spark, folder).select("app_id", mask_identifier(F.col("aadhaar")).alias("masked"))


MASK_IDENTIFIERS_SQL = """
SELECT app_id, CASE WHEN aadhaar IS NOT NULL THEN 'XXXX-XXXX-' || right(aadhaar, 4) END AS masked
FROM mutation_requests
"""


def facet_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Applications in the district of the first application, of type Sale or
    Gift, whose applicant name contains 'ka' in any case."""
    df = requests(spark, folder)
    first_district = df.agg(F.min_by("district", "app_id")).first()[0]
    facets = {"district": ("equals", first_district), "mutation_type": ("in", ["Sale", "Gift"]),
              "applicant_name": ("icontains", "ka")}
    return R.facet_filter(df, facets).select("app_id", "district", "mutation_type", "applicant_name")


FACET_FILTER_SQL = """
SELECT app_id, district, mutation_type, applicant_name FROM mutation_requests
WHERE district = (SELECT district FROM mutation_requests ORDER BY app_id LIMIT 1)
  AND mutation_type IN ('Sale', 'Gift') AND contains(lower(applicant_name), 'ka')
"""


def location_domains(spark: SparkSession, folder: str) -> DataFrame:
    """Sorted taluks per district and villages per taluk."""
    df = requests(spark, folder)
    return R.distinct_domain(df, "taluk", "district", "taluk").unionByName(
        R.distinct_domain(df, "village", "taluk", "village"))


LOCATION_DOMAINS_SQL = """
SELECT 'taluk' AS level, district AS parent, list_sort(list(DISTINCT taluk)) AS values FROM mutation_requests
WHERE taluk IS NOT NULL AND district IS NOT NULL GROUP BY district
UNION ALL
SELECT 'village', taluk, list_sort(list(DISTINCT village)) FROM mutation_requests
WHERE village IS NOT NULL AND taluk IS NOT NULL GROUP BY taluk
"""


def render_notices(spark: SparkSession, folder: str, lang: str = "kn") -> DataFrame:
    """A receipt notice per application in Kannada where a template exists, else English."""
    return R.render_notices(requests(spark, folder), lang)


PARCEL = ["district", "taluk", "village", "survey_no"]


def contested_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels that different people claim in several applications. Case and outer
    white space play no part; applications that don't name a parcel are left out."""
    folded = lambda c: F.nullif(F.lower(trim_ws(c)), F.lit(""))
    claims = requests(spark, folder).select("app_id", "submitted_at", folded("applicant_name").alias("applicant"), *[folded(c).alias(c) for c in PARCEL])
    parcels = claims.dropna(subset=PARCEL).groupBy(*PARCEL).agg(
        F.count(F.lit(1)).alias("n_applications"), F.size(F.collect_set("applicant")).cast("long").alias("n_applicants"),
        F.array_sort(F.collect_list("app_id")).alias("app_ids"), F.min("submitted_at").alias("first_submitted"), F.max("submitted_at").alias("last_submitted"))
    return parcels.where("n_applicants > 1")


def _folded(c: str) -> str:
    return f"nullif(lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')), '')"


CONTESTED_PARCELS_SQL = f"""
WITH c AS (SELECT app_id, submitted_at, {_folded('applicant_name')} AS applicant, {', '.join(f'{_folded(c)} AS {c}' for c in PARCEL)} FROM mutation_requests)
SELECT {', '.join(PARCEL)}, count(*) AS n_applications, count(DISTINCT applicant) AS n_applicants, list(app_id ORDER BY app_id) AS app_ids,
  min(submitted_at) AS first_submitted, max(submitted_at) AS last_submitted
FROM c WHERE {' AND '.join(f'{c} IS NOT NULL' for c in PARCEL)} GROUP BY ALL HAVING count(DISTINCT applicant) > 1
"""


DEFAULT_DAYS, DEFAULT_OFFICE = 30, "Tahsildar Office"


def mutation_processing_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """How long each application will take, which office decides it and which
    documents are missing. Of several times for a type the longest counts; types without any get a default."""
    times = read_table(spark, folder, "processing_times").select(
        F.lower(trim_ws("mutation_type")).alias("kind"), trim_ws("processing_days").alias("days"), trim_ws("authority").alias("authority"))
    usable = times.where(F.col("days").rlike("^[0-9]{1,4}$") & (F.col("authority") != "") & (F.col("kind") != ""))
    longest = usable.groupBy("kind").agg(F.min(F.struct((-F.col("days").cast("int")).alias("least"), F.col("authority"))).alias("t"))
    asked = requests(spark, folder).select("app_id", F.lower(trim_ws("mutation_type")).alias("kind")).join(longest, "kind", "left")
    return asked.join(document_checklist(spark, folder).select("app_id", "missing", "complete"), "app_id").select(
        "app_id", F.coalesce(-F.col("t.least"), F.lit(DEFAULT_DAYS)).alias("processing_days"), F.coalesce("t.authority", F.lit(DEFAULT_OFFICE)).alias("authority"),
        F.col("t").isNull().alias("is_default"), "missing", "complete")
