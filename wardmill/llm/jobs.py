"""Jobs that run each corpus operator on a directory of tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url,
html), ``benchmark`` (item_id, text) and ``labels`` (doc_id, toxic), each as ``<table>.parquet``.
"""

import logging
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from wardmill.functions.rules import any_of
from wardmill.llm import (
    decontamination,
    language_id,
    main_text,
    near_duplicates,
    packing,
    quality_classifier,
    quality_rules,
    repeated_passages,
    secret_scan,
    surrogates,
)

log = logging.getLogger(__name__)

SURROGATE_KEY_ENV_VAR = "WARDMILL_SURROGATE_KEY"
TRIAL_KEY = "a public key for trial runs"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def get_surrogate_secret() -> str:
    """Return the secret in ``WARDMILL_SURROGATE_KEY``, or warn and use the public trial key."""
    if not os.environ.get(SURROGATE_KEY_ENV_VAR):
        log.warning(
            "%s is not set: anyone can test guesses against the surrogates",
            SURROGATE_KEY_ENV_VAR,
        )
    return os.environ.get(SURROGATE_KEY_ENV_VAR) or TRIAL_KEY


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report secret counts and spans per document, including which secrets should be revoked.

    Each document is treated as a repository and its source as the owner. Spans are formatted as
    ``kind:start:end``. ``base_sha256`` hashes the base detectors' spans so scans can be compared.
    """
    base_kinds = [detector.kind for detector in secret_scan.BASE_DETECTORS]

    def filter_findings(field: str, *values: str) -> Column:
        return F.filter("findings", lambda finding: finding[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        spans = transform(
            findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
        )
        return array_join(spans, ",")

    def count_findings(field: str, values: list[str]) -> list[Column]:
        return [
            size(filter_findings(field, value)).cast("long").alias(f"n_{value}")
            for value in values
        ]

    return secret_scan.scan(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *count_findings("kind", base_kinds),
        sha2(format_spans(filter_findings("kind", *base_kinds)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("findings")).alias("spans"),
        *count_findings("status", ["live", "shared", "example"]),
        format_spans(filter_findings("status", "live")).alias("live_spans"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article text from each web page."""
    articles = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return articles.select("page_id", "url", "text", "n_chars")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, which would inflate evaluation scores."""
    docs = read_table(spark, data_dir, "documents")
    matches = decontamination.find_benchmark_matches(
        docs, read_table(spark, data_dir, "benchmark")
    )
    return decontamination.flag_contaminated(docs.select("doc_id"), matches)


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics for each document and apply the quality rules.

    ``base_failed`` flags documents that are too short or too repetitive, regardless of other rules.
    """
    metric_names = quality_rules.BASE_MEASURES
    docs_with_metrics = quality_rules.with_measures(
        read_table(spark, data_dir, "documents"), metric_names
    )
    metric_columns = {name: col(name) for name in metric_names}
    base_failed = any_of(
        rule.rejects(metric_columns) for rule in quality_rules.BASE_RULES
    )
    rule_results = quality_rules.apply_cascade(docs_with_metrics, measured=metric_names)
    return rule_results.select(
        "doc_id", *metric_names, base_failed.alias("base_failed"), "kept"
    )


def sequence_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the layout for packing all documents into 1,024-token training sequences."""
    return build_sequence_layout(read_table(spark, data_dir, "documents"))


def build_sequence_layout(docs: DataFrame) -> DataFrame:
    """Return one row per chunk, with its position and a token id checksum for loaders to verify."""
    chunks = packing.cut_pieces(docs).select(
        "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.place_pieces(chunks, packing.estimate_shard_count(docs))


def training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents and return the padded token ids of each sequence."""
    docs = read_table(spark, data_dir, "documents")
    packed_chunks = packing.place_pieces(
        packing.cut_pieces(docs), packing.estimate_shard_count(docs)
    )
    return packing.assemble_sequences(packed_chunks)


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove long passages that also appear in a document with a lower id."""
    return repeated_passages.remove_repeated_passages(
        read_table(spark, data_dir, "documents")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 80% of their four-word shingles, and keep one per group."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates.group_near_duplicates(docs, width=4).drop("n_rows")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the quality classifier on the corpus and use it to score every document."""
    docs = read_table(spark, data_dir, "documents")
    model = quality_classifier.train(docs, read_table(spark, data_dir, "labels"))
    scored_docs = quality_classifier.classify(docs, model)
    return scored_docs.select("doc_id", "quality_score", "toxicity_score", "kept")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. ``held_out`` flags the 25% reserved for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, data_dir, "documents")
    docs = docs.withColumn("held_out", coalesce(is_held_out, lit(False)))
    model = language_id.train(docs.where("NOT held_out"))
    return language_id.identify(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the PII in each document with surrogate values."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return surrogates.replace_personal_data(docs, get_surrogate_secret())


JOBS = (
    secret_report,
    page_articles,
    benchmark_leaks,
    rule_verdicts,
    sequence_layout,
    training_sequences,
    texts_without_repeats,
    near_duplicate_groups,
    quality_scores,
    document_languages,
    pseudonymized_texts,
)
