"""Language identification using multinomial naive Bayes over hashed character n-grams.

Each task counts n-grams per language and Spark sums the partial counts, so training uses all
labelled text. The model is a language-by-bucket matrix whose size is independent of corpus size. It
is broadcast, and each batch of documents is scored against it as a sparse matrix.
"""

from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wardmill.llm.batches import (
    SLICE_BYTES,
    annotate,
    broadcast,
    slice_batches,
    sanitize_text,
)
from wardmill.llm.words import LETTERS, Ragged, code_points, odd_numbers

UNDETERMINED = "und"
MAX_ORDER = 4
BUCKET_BITS = 17

# Limits the broadcast model to 128 MB and the per-task counts to 256 MB.
MAX_LANGUAGES = 256


class LanguageModel(NamedTuple):
    """Sorted language labels, with a log prior and a row of n-gram log-probabilities for each."""

    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def predict(self, texts: list[str]) -> tuple[list[str], np.ndarray]:
        """Return the most likely language of each text and its posterior probability."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        symbols = _letter_symbols(texts)
        log_scores = np.repeat(self.log_priors[:, None], len(texts), axis=1)
        for buckets in _ngram_buckets(symbols.values):
            for language_scores, weights in zip(log_scores, self.log_probabilities):
                language_scores += symbols.reduce(np.add, weights.take(buckets))
        has_letters = symbols.sizes() > 0
        labels = [*self.languages, UNDETERMINED]
        label_indices = np.where(has_letters, log_scores.argmax(axis=0), -1)
        posteriors = has_letters / np.exp(log_scores - log_scores.max(axis=0)).sum(
            axis=0
        )
        return [labels[index] for index in label_indices], posteriors


def train(labelled_docs: DataFrame, smoothing: float = 0.5) -> LanguageModel:
    """Train on the full ``text`` of every row with a non-null ``lang`` and at least one letter.

    Rows are not deduplicated. If no rows qualify, the model predicts ``und`` for every text. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` distinct labels.
    """
    training_docs = labelled_docs.select(
        col("lang").cast("string"), sanitize_text()
    ).where("lang IS NOT NULL")
    if training_docs.select("lang").distinct().count() > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages")
    partial_counts = training_docs.mapInArrow(
        _count_ngrams, "lang string, bucket int, n long"
    )
    total_counts = (
        partial_counts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(pc.unique(total_counts["lang"]).to_pylist())
    count_matrix = np.zeros((len(languages), 2**BUCKET_BITS + 1))
    label_indices = pc.index_in(total_counts["lang"], pa.array(languages, pa.string()))
    count_matrix[label_indices.to_numpy(), total_counts["bucket"].to_numpy()] = (
        total_counts["n"].to_numpy()
    )
    ngram_counts = count_matrix[:, :-1] + smoothing
    doc_counts = count_matrix[:, -1]
    log_probabilities = np.log(
        ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    ).astype(np.float32)
    return LanguageModel(
        languages, np.log(doc_counts / doc_counts.sum()), log_probabilities
    )


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, based only on the full text.

    Text that is null or has no letters gets ``und`` with a score of 0. Ties go to the first
    language in sorted order. Duplicate rows get the same prediction, and empty input returns no
    rows. Existing columns are preserved unless an output column has the same name.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def predict_batch(batch: pa.RecordBatch) -> tuple:
        return broadcast_model.value.predict(batch["text"].to_pylist())

    return annotate(docs, predict_batch, "lang_pred string, score double")


def _letter_symbols(texts: list[str]) -> Ragged:
    """Return the lowercased letters of each text, with a single 0 delimiter after each word."""
    codepoints = code_points(texts)
    symbols = LETTERS(codepoints.values)
    is_letter = symbols != 0
    return Ragged(symbols, codepoints.bounds).where(is_letter | np.roll(is_letter, 1))


def _ngram_buckets(symbols: np.ndarray) -> Iterator[np.ndarray]:
    """For each order, yield the bucket of the n-gram ending at each symbol, left-padding words."""
    prefix_hashes = np.zeros_like(symbols)
    in_word = symbols[:-1] != 0
    for factor in odd_numbers(MAX_ORDER).astype(np.uint32):
        hashes = (prefix_hashes + symbols) * factor
        yield (hashes >> 32 - BUCKET_BITS).astype(np.intp)
        prefix_hashes[1:] = hashes[:-1] * in_word


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams per language. An extra final bucket holds the document count."""
    counts = defaultdict(lambda: np.zeros(2**BUCKET_BITS + 1, np.int64))
    for batch in slice_batches(batches, 4 * SLICE_BYTES):
        for language in pc.unique(batch["lang"]).to_pylist():
            symbols = _letter_symbols(
                batch["text"].filter(pc.equal(batch["lang"], language)).to_pylist()
            )
            counts[language][-1] += np.count_nonzero(symbols.sizes())
            for buckets in _ngram_buckets(symbols.values):
                counts[language] += np.bincount(buckets, minlength=2**BUCKET_BITS + 1)
    for language, bucket_counts in counts.items():
        buckets = np.flatnonzero(bucket_counts).astype(np.int32)
        labels = pa.repeat(language, len(buckets))
        yield pa.record_batch(
            {"lang": labels, "bucket": buckets, "n": bucket_counts[buckets]}
        )
