"""De-identify the treatment mart for external research: pseudonyms, date shifts and capped ages."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    make_dt_interval,
    sha2,
    substring,
    unhex,
    when,
)

from wardmill.functions.clock import calendar_year

AGE_CAP = 90
MAX_SHIFT_WEEKS = 52

# Explicit allowlist, so columns added to the mart are not released by default.
RELEASED_COLUMNS = (
    "day_of_week",
    "year",
    "appt_time",
    "appt_status_nm",
    "rsn_for_visit_list",
    "insurance_class",
    "bup_previous_time",
    "emer_adm_date",
    "emer_hospitalized_yn",
    "emer_disch_time",
    "emer_rsn_visit",
    "bridge_status",
    "bridge_start_date",
    "bridge_end_date",
    "age_yrs",
    "sex",
    "raceth",
    "language_primary",
    "relationship_status",
)


def hmac_sha256(key: str, msg: Column) -> Column:
    """Compute a hex-encoded HMAC-SHA-256 (RFC 2104) using Spark's built-in ``sha2``."""
    secret = key.encode()
    block = (hashlib.sha256(secret).digest() if len(secret) > 64 else secret).ljust(
        64, b"\0"
    )
    inner, outer = (lit(bytes(byte ^ pad for byte in block)) for pad in (0x36, 0x5C))
    return sha2(concat(outer, unhex(sha2(concat(inner, msg.cast("binary")), 256))), 256)


def research_extract(mart: DataFrame, key: str | None) -> DataFrame:
    """Replace IDs with keyed pseudonyms and shift each patient's timestamps back by whole weeks.

    Preserves weekdays, times of day and intervals within a patient. Output is deterministic for a
    given key, and extracts made with different keys cannot be joined. Requires no shuffle.
    """
    if not key:
        raise ValueError("A research extract needs a secret key")

    def hash_id(domain: str, column: str) -> Column:
        return hmac_sha256(key, concat(lit(f"{domain}:"), col(column).cast("string")))

    shift_hash = conv(substring(hash_id("shift", "pat_id"), 1, 8), 16, 10).cast("long")
    shift = make_dt_interval((7 * (1 + shift_hash % MAX_SHIFT_WEEKS)).cast("int"))
    timestamp_cols = [name for name, dtype in mart.dtypes if dtype == "timestamp_ntz"]
    age = col("age_yrs")
    return (
        mart.withColumn("shift", shift)
        .withColumns({name: col(name) - col("shift") for name in timestamp_cols})
        .withColumn("year", calendar_year("appt_time"))
        .withColumn("age_yrs", when(age > AGE_CAP, AGE_CAP).otherwise(age))
        .select(
            hash_id("patient", "pat_id").alias("patient_pseudonym"),
            hash_id("encounter", "pat_enc_csn_id").alias("encounter_pseudonym"),
            *RELEASED_COLUMNS,
        )
    )
