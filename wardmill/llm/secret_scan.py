"""Detect credentials and classify them as live or example by their number of owners.

A tutorial key appears under many owners, while a leaked key appears under only one. Candidates are
therefore hashed, and distinct repositories and owners are counted per hash across the corpus. The
scan outputs only offsets and hashes, never the source text or the secrets themselves.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    concat,
    count,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from wardmill.llm.batches import sanitize_text
from wardmill.llm.expressions import find_all
from wardmill.operators.skew import lookup
from wardmill.session import materialize


class Detector(NamedTuple):
    """A regex rule. ``group`` captures the secret, which must be at least ``min_length`` long."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


# Always reported.
BASE_DETECTORS = (
    Detector(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
)

# Broader patterns, reported only when classified as live: passwords embedded in URLs, and long
# mixed-case strings containing digits, the token format of most services.
LOOSE_DETECTORS = (
    Detector("url", r"://[\w.%+-]++:([^\s/@]++)(?=@)", group=1, min_length=6),
    Detector(
        "opaque",
        r"(?<![\w+-])(?=[\w+-]{24})(?=[\w+-]*?\d)(?=[\w+-]*?[a-z])(?=[\w+-]*?[A-Z])[\w+-]++",
    ),
)

# Common placeholders used instead of a real secret.
PLACEHOLDERS = r"(?i)example|sample|dummy|placeholder|change_?me|your|redacted|xxxx"
MIN_DISTINCT_CHARACTERS = 6


def scan(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
) -> DataFrame:
    """Return each text's ``doc_id`` and ``findings``, sorted by start offset and then detector.

    A finding has ``kind``, ``start`` and ``end`` (code points, end exclusive), the secret's SHA-256
    ``digest``, its ``n_repositories`` and ``n_owners`` in the corpus, and a ``status``:

    - ``example``: has at least ``min_example_owners`` owners, or looks like a placeholder;
    - ``live``: has exactly one owner, in any number of repositories;
    - ``shared``: anything in between.

    Null or empty text has no findings, and long texts are not truncated. Null counts as a distinct
    owner or repository. Rows with duplicate or null ids each keep their own findings. Empty input
    returns no rows, and other columns are ignored.
    """
    texts = docs.select(
        "doc_id",
        col(repository_col).alias("repository"),
        col(owner_col).alias("owner"),
        sanitize_text(),
    )
    candidate_cols = [
        _candidates(*pair) for pair in enumerate(BASE_DETECTORS + LOOSE_DETECTORS)
    ]
    # Row ids are materialized with the candidates so they stay stable in downstream steps.
    new_cols = {"row": monotonically_increasing_id(), "found": concat(*candidate_cols)}
    scanned = materialize(texts.withColumns(new_cols).drop("text"), "secrets")
    candidates = scanned.select("row", "doc_id", "repository", "owner", inline("found"))
    status = (
        when(col("placeholder") | (col("n_owners") >= min_example_owners), "example")
        .when(col("n_owners") == 1, "live")
        .otherwise("shared")
    )
    finding = struct(
        "start",
        "detector",
        "end",
        "kind",
        "digest",
        "n_repositories",
        "n_owners",
        "status",
    )
    classified = (
        lookup(
            candidates,
            count_repositories_and_owners(candidates),
            "digest",
            ["row", "start"],
            "inner",
        )
        .withColumn("status", status)
        .where((col("detector") < len(BASE_DETECTORS)) | (col("status") == "live"))
        .select("row", "doc_id", finding.alias("finding"))
    )
    return (
        classified.unionByName(
            scanned.select("row", "doc_id"), allowMissingColumns=True
        )
        .groupBy("row", "doc_id")
        .agg(sort_array(collect_list("finding")).alias("findings"))
        .drop("row")
    )


def count_repositories_and_owners(candidates: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per ``digest``. Repository names are scoped by owner.

    Each step partially aggregates before its shuffle, so a very common secret does not cause skew.
    """
    return (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )


def _candidates(detector_idx: int, detector: Detector) -> Column:
    def build_candidate(match: Column) -> Column:
        value = match["value"]
        n_distinct = size(array_distinct(split(value, "")))
        return struct(
            lit(detector_idx).alias("detector"),
            lit(detector.kind).alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
            sha2(value, 256).alias("digest"),
            (value.rlike(PLACEHOLDERS) | (n_distinct < MIN_DISTINCT_CHARACTERS)).alias(
                "placeholder"
            ),
        )

    matches = find_all(col("text"), detector.pattern, detector.group)
    valid_matches = F.filter(
        matches, lambda match: length(match["value"]) >= detector.min_length
    )
    return transform(valid_matches, build_candidate)
