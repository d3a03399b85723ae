"""Entity resolution from patient ids to person ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if

from wardmill.linkage.crosswalk import get_distinct_id_pairs
from wardmill.operators.graph import connected_components
from wardmill.operators.groups import union_all
from wardmill.operators.skew import lookup
from wardmill.session import materialize


def build_identity_clusters(patients: DataFrame, id_registry: DataFrame) -> DataFrame:
    """Cluster patient ids that share MRNs, directly or transitively.

    Each id gets its cluster's minimum id as ``person_id``, plus the cluster's id and MRN counts.
    Ids that share an MRN are linked only to the minimum id among them, not pairwise, and ids with
    no shared MRN are excluded from the connected components iteration.
    """
    id_pairs = get_distinct_id_pairs(patients, id_registry).where(
        col("pat_id").isNotNull()
    )
    min_id_per_mrn = id_pairs.groupBy("pat_mrn_id").agg(F.min("pat_id").alias("lowest"))
    edges = materialize(
        lookup(id_pairs, min_id_per_mrn, "pat_mrn_id", ["pat_id"], "inner"), "holdings"
    )
    clusters = connected_components(edges.select("pat_id", "lowest").toDF("src", "dst"))
    # Count each MRN only for its minimum patient id, to avoid double counting within a cluster.
    members = (
        union_all([edges, clusters.withColumnRenamed("node", "pat_id")])
        .groupBy("pat_id")
        .agg(
            coalesce(F.min("component"), "pat_id").alias("person_id"),
            count_if(col("lowest") == col("pat_id")).alias("numbers"),
        )
    )
    cluster_sizes = members.groupBy("person_id").agg(
        count("*").alias("id_count"), F.sum("numbers").alias("mrn_count")
    )
    return lookup(members, cluster_sizes, "person_id", ["pat_id"], "inner").select(
        "pat_id", "person_id", "id_count", "mrn_count"
    )
