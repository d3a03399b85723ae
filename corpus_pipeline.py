"""From raw documents to training sequences: filter, deduplicate, decontaminate, mask and pack.

Each stage takes a session, the previous stage's output, and the corpus directory. All but the last
preserve the input schema. The first stage drops null and empty texts, and the second drops
duplicate rows and rows with a null id. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from wardmill.llm import (
    decontamination,
    jobs,
    near_duplicates,
    quality_classifier,
    surrogates,
)
from wardmill.session import output_folder, temporary_settings

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def _get_arrow_batch_limit(spark: SparkSession) -> str:
    return spark.conf.get(ARROW_BATCH_SETTING, "3m")


def _set_default_arrow_batch_limit(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to 3 MB, unless the session already sets a limit.

    Spark's default is 64 MB per batch, and each task holds several copies outside the JVM heap.
    """
    spark.conf.set(ARROW_BATCH_SETTING, _get_arrow_batch_limit(spark))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train the classifier and drop documents that are low quality, toxic or contain no words."""
    _set_default_arrow_batch_limit(spark)
    model = quality_classifier.train(docs, jobs.read_table(spark, sf_dir, "labels"))
    return quality_classifier.drop_rejected(docs, model)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (Jaccard similarity >= 0.8 on 5-word shingles), keeping the lowest id."""
    _set_default_arrow_batch_limit(spark)
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents containing at least 80% of a benchmark item. Null and empty texts are kept."""
    _set_default_arrow_batch_limit(spark)
    matches = decontamination.find_benchmark_matches(
        docs, jobs.read_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, matches)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogates and update ``n_chars`` for changed rows. No rows are dropped."""
    passthrough_struct = struct("*").withField("text", lit(""))
    wrapped = docs.select(passthrough_struct.alias("row"), "doc_id", "text")
    masked = surrogates.replace_personal_data(wrapped, jobs.get_surrogate_secret())
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        length = when(col("n_replaced") > 0, F.length("text")).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", length)
    return masked.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, one row per piece. A null text yields only the EOS token."""
    _set_default_arrow_batch_limit(spark)
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pii", mask_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to a new directory named after it under ``output_dir``, which defaults
    to the shared directory. The sequence layout refers to the texts written by the ``pii`` stage.
    The session configuration is restored on exit.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    with temporary_settings(
        spark, {ARROW_BATCH_SETTING: _get_arrow_batch_limit(spark)}
    ):
        for name, stage in STAGES:
            result, path = stage(spark, docs, sf_dir), output_folder(
                spark, output_dir, name
            )
            result.write.parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs
