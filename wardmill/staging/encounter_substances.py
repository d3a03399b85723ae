"""Tag encounters with substances, allowing for inconsistent clinician-entered text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    coalesce,
    col,
    collect_set,
    explode_outer,
    lit,
    lower,
    nullif,
    sort_array,
    to_date,
    upper,
)

from wardmill.clinical.substances import tag_substances
from wardmill.functions.rules import all_not_null
from wardmill.functions.text import split_comma_separated, yes_no

# Poisonings are ICD-10 categories T36 to T65, or "T." in the hospital's legacy format.
POISONING_CODE = r"^T(\.|3[6-9]|[45][0-9]|6[0-5])"


def encounter_substances(diagnoses: DataFrame) -> DataFrame:
    """Return one row per encounter and substance, with its first date, codes and overdose flag.

    Unlike the staged diagnoses, this ignores case, treats a null description as an empty string and
    recognises every poisoning code.
    """
    normalized = diagnoses.where(all_not_null("pat_enc_csn_id", "contact_date")).select(
        "pat_enc_csn_id",
        to_date("contact_date").alias("dx_date"),
        upper("current_icd10_list").alias("codes"),
        lower(coalesce("dx_name", lit(""))).alias("description"),
    )
    # collect_set aggregates map-side, and its size is bounded by the number of ICD-10 codes.
    code_list = array_join(sort_array(collect_set("code")), ", ")
    return (
        tag_substances(normalized, "codes", "description")
        .withColumn("code", explode_outer(split_comma_separated(col("codes"))))
        .groupBy("pat_enc_csn_id", "substance_type")
        .agg(
            F.min("dx_date").alias("dx_date"),
            nullif(code_list, lit("")).alias("icd10"),
            yes_no(bool_or(col("code").rlike(POISONING_CODE))).alias("overdose_yn"),
        )
    )
