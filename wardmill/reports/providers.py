"""Provider caseload and patient handoff reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    count,
    count_distinct,
    datediff,
    explode_outer,
    lower,
    zeroifnull,
)

from wardmill.clinical.events import current_encounters
from wardmill.functions.rules import all_not_null
from wardmill.functions.text import split_comma_separated
from wardmill.operators.graph import page_rank
from wardmill.operators.groups import union_all
from wardmill.operators.timeline import with_previous
from wardmill.session import materialize

ROLES = {
    "visit": "visit_prov_id",
    "pcp": "pcp_prov_id",
    "admission": "admission_prov_id",
    "billing": "bill_attend_prov_id",
}


def specialty_caseload(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Count encounters, patients and providers by provider specialty and role.

    An encounter counts in full under each of its provider's specialties, or under ``unknown`` if
    the provider directory lists none.
    """
    latest_encounters = current_encounters(
        encounters,
        "pat_id",
        *[col(column).alias(role) for role, column in ROLES.items()]
    )
    provider_specialties = providers.select(
        "prov_id",
        array_distinct(split_comma_separated(lower("specialty_list"))).alias(
            "specialties"
        ),
    )
    return (
        latest_encounters.unpivot("pat_id", list(ROLES), "provider_role", "prov_id")
        .where(all_not_null("prov_id"))
        .groupBy("provider_role", "prov_id", "pat_id")
        .count()
        .join(provider_specialties, "prov_id", "left")
        .withColumn("specialty", explode_outer("specialties"))
        .fillna("unknown", ["specialty"])
        .groupBy("specialty", "provider_role")
        .agg(
            F.sum("count").alias("encounter_count"),
            count_distinct("pat_id").alias("patient_count"),
            count_distinct("prov_id").alias("provider_count"),
        )
    )


def handoffs(
    encounters: DataFrame, providers: DataFrame, within_days: int = 30
) -> DataFrame:
    """Build the edge list of handoffs from provider ``src`` to ``dst``, counted in ``weight``.

    A handoff is a patient's two consecutive visits with different providers, at most
    ``within_days`` apart. Visits with providers missing from the provider directory are ignored.
    """
    visits = current_encounters(
        encounters,
        "pat_id",
        "contact_date",
        col("visit_prov_id").alias("prov_id"),
        where=all_not_null("pat_id", "contact_date"),
    ).join(providers, "prov_id", "left_semi")
    return (
        with_previous(
            visits, ["pat_id"], ["contact_date", "pat_enc_csn_id"], ["prov_id"]
        )
        .where(col("previous.prov_id") != col("prov_id"))
        .where(datediff("contact_date", "previous.contact_date") <= within_days)
        .groupBy(col("previous.prov_id").alias("src"), col("prov_id").alias("dst"))
        .agg(count("*").alias("weight"))
    )


def handoff_rank(encounters: DataFrame, providers: DataFrame) -> DataFrame:
    """Compute each provider's inbound and outbound handoffs and PageRank in the handoff graph."""
    edges = materialize(handoffs(encounters, providers), "handoffs")
    metric_dfs = [
        edges.select("dst", "weight").toDF("prov_id", "received"),
        edges.select("src", "weight").toDF("prov_id", "given"),
        page_rank(edges).withColumnRenamed("node", "prov_id"),
    ]
    return (
        union_all(metric_dfs)
        .groupBy("prov_id")
        .agg(
            zeroifnull(F.sum("received")).alias("handoffs_in"),
            zeroifnull(F.sum("given")).alias("handoffs_out"),
            F.max("score").alias("rank_score"),
        )
    )
