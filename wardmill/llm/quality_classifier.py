"""A weakly supervised quality classifier that needs no quality labels.

Overlapping heuristics vote on every document, and Spark counts each vote pattern. From these
counts, expectation-maximisation estimates the reliability of each heuristic. The posterior labels
are then used to train a linear scorer over hashed words and word shapes, which scores all
documents.

Toxic text can be well written, so surface heuristics do not detect it. If moderation flags are
available, a second scorer is trained on them using the same features.
"""

import math
import string
from collections.abc import Callable, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, pmod, struct, xxhash64

from wardmill.llm.batches import annotate, broadcast, map_slices, sanitize_text
from wardmill.llm.weak_labels import (
    ABSTAIN,
    BAD,
    GOOD,
    Features,
    LabelModel,
    LinearScorer,
    fit_label_model,
    fit_scorer,
)
from wardmill.llm.words import (
    EXACT,
    LETTERS,
    WHITE_SPACE,
    Alphabet,
    Ragged,
    all_characters,
    code_points,
    mix64,
    shingles,
    split_words,
)

BUCKETS = 2**20

# Upper bounds on the expected size of each scorer's training sample.
SAMPLE_DOCUMENTS = 20_000
SAMPLE_WORDS = 6_000_000

# Word shape bit flags: the character classes in the word, whether it repeats the previous word
# (STUTTER), and whether it starts a trigram seen earlier in the text (ECHO).
SMALL, CAPITAL, DIGIT, STOP, PUNCTUATION, EXCLAMATION, SYMBOL, STUTTER, ECHO = (
    1 << bit for bit in range(9)
)
LETTER = SMALL | CAPITAL

# Punctuation used in prose. All other ASCII punctuation counts as a symbol.
MARKS = {STOP: ".?。", EXCLAMATION: "!", PUNCTUATION: ",;:'\"()-"}


def _character_kinds() -> np.ndarray:
    characters = all_characters()
    kinds = np.full(len(characters), PUNCTUATION, np.uint16)
    kinds[np.strings.isalpha(characters)] = SMALL
    kinds[np.strings.isupper(characters)] = CAPITAL
    kinds[np.strings.isdigit(characters)] = DIGIT
    for kind, marks in ({SYMBOL: string.punctuation} | MARKS).items():
        kinds[list(map(ord, marks))] = kind
    kinds[WHITE_SPACE] = 0
    return kinds


CHARACTER_KINDS = Alphabet(_character_kinds)


class WordShapes:
    """Shape flags for each word in a slice of texts."""

    def __init__(self, chars: Ragged):
        words = split_words(chars, EXACT)
        hashes = words.hashes.values
        row_ids = words.hashes.owners()
        shapes = np.bitwise_or.reduceat(CHARACTER_KINDS(chars.values), words.starts)
        shapes[1:][
            (hashes[1:] == hashes[:-1]) & (row_ids[1:] == row_ids[:-1])
        ] |= STUTTER
        starts = np.flatnonzero(row_ids[2:] == row_ids[:-2])
        trigrams = shingles(words.hashes, 3).values + row_ids[starts].astype(np.uint64)
        order = np.argsort(trigrams, kind="stable")
        shapes[starts[order[1:][np.diff(trigrams[order]) == 0]]] |= ECHO
        self.words = Ragged(shapes, words.hashes.bounds)

    def share(self, any_of: int, none_of: int = 0) -> np.ndarray:
        """Return each text's fraction of words with an ``any_of`` flag and no ``none_of`` flag."""
        shapes = self.words.values
        matching = (shapes & any_of != 0) & (shapes & none_of == 0)
        return self.words.reduce(np.add, matching) / np.maximum(self.words.sizes(), 1)


def vote(bad: np.ndarray | bool = False, good: np.ndarray | bool = False) -> np.ndarray:
    """Return ``BAD`` where ``bad``, otherwise ``GOOD`` where ``good``, otherwise ``ABSTAIN``."""
    return np.where(bad, BAD, np.where(good, GOOD, ABSTAIN))


def _vote_plain_prose(shapes: WordShapes) -> np.ndarray:
    plain_fraction = shapes.share(SMALL, none_of=SYMBOL | STUTTER | ECHO)
    return vote(bad=plain_fraction < 0.65, good=plain_fraction > 0.8)


Labeller = Callable[[WordShapes], np.ndarray]

LABELLERS: Mapping[str, Labeller] = {
    "plain_prose": _vote_plain_prose,
    "symbols": lambda s: vote(bad=s.share(SYMBOL) > 0.2, good=s.share(SYMBOL) < 0.02),
    "few_letters": lambda s: vote(bad=s.share(LETTER) < 0.7),
    "capitals": lambda s: vote(bad=s.share(CAPITAL, none_of=SMALL) > 0.4),
    "exclamations": lambda s: vote(bad=s.share(EXCLAMATION) > 0.2),
    "stutter": lambda s: vote(bad=s.share(STUTTER) > 0.25),
    "echo": lambda s: vote(bad=s.share(ECHO) > 0.5, good=s.share(ECHO) < 0.1),
    "sentences": lambda s: vote(
        good=s.share(STOP, none_of=SYMBOL | EXCLAMATION | STUTTER) > 0.02
    ),
}


class QualityModel(NamedTuple):
    """The label model, the quality scorer and an optional toxicity scorer trained on flags."""

    labels: LabelModel
    quality: LinearScorer
    toxicity: LinearScorer | None


def train(
    docs: DataFrame,
    flags: DataFrame | None = None,
    labellers: Mapping[str, Labeller] = LABELLERS,
    sample_documents: int = SAMPLE_DOCUMENTS,
    sample_words: int = SAMPLE_WORDS,
) -> QualityModel:
    """Fit the label model on all documents, and the scorers on samples within both size limits.

    ``flags`` has ``doc_id`` and ``toxic`` (0 or 1). Null flags are ignored and conflicting flags
    resolve to 1. The toxicity scorer is trained only if both classes occur. Samples are selected by
    hash and deduplicated by text, so duplicates cannot dominate them. A model trained on no
    documents keeps every text that has at least one word.
    """
    texts = docs.select(col("doc_id").cast("long"), sanitize_text())
    votes = map_slices(
        texts, lambda rows: _compute_votes(rows, labellers), "votes binary, words long"
    )
    vote_counts = votes.groupBy("votes").agg(
        count("*").alias("n"), F.sum("words").alias("words")
    )
    # Safe to collect: at most 3 ** len(labellers) rows, regardless of corpus size.
    vote_counts = vote_counts.toArrow().sort_by("votes")
    doc_counts = vote_counts["n"].to_numpy()
    word_counts = vote_counts["words"].to_numpy()
    label_model = fit_label_model(_vote_matrix(vote_counts, len(labellers)), doc_counts)

    size = min(
        sample_documents,
        math.ceil(sample_words * doc_counts.sum() / max(word_counts.sum(), 1)),
    )
    sampled_texts = texts.where(
        pmod(xxhash64("text"), max(int(doc_counts.sum()), 1)) < size
    )
    sample = _featurize_sample(sampled_texts.withColumn("toxic", lit(None)), labellers)
    posterior = label_model.posterior(_vote_matrix(sample, len(labellers)))
    quality = fit_scorer(_unpack_features(sample), posterior, BUCKETS)
    del sample
    if flags is None:
        return QualityModel(label_model, quality, None)

    # Flags may cover a tiny fraction of the corpus, so sample directly from them.
    sampled_flags = flags.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).dropna()
    sampled_flags = sampled_flags.orderBy(xxhash64("doc_id")).limit(size)
    sample = _featurize_sample(
        texts.join(F.broadcast(sampled_flags), "doc_id"), labellers
    )
    toxic = sample["toxic"].to_numpy()
    has_both_classes = 0 < toxic.sum() < len(toxic)
    toxicity = (
        fit_scorer(_unpack_features(sample), toxic, BUCKETS)
        if has_both_classes
        else None
    )
    return QualityModel(label_model, quality, toxicity)


def classify(docs: DataFrame, model: QualityModel, threshold: float = 0.5) -> DataFrame:
    """Score each full text and add ``quality_score``, ``toxicity_score`` and ``kept``.

    A document is kept if its quality is at least the threshold and its toxicity is below it. A null
    or wordless text scores 0 for both and is rejected. Duplicate rows get the same scores, and
    empty input returns no rows. Other columns are preserved unless a new column has the same name.
    """
    broadcast_model = broadcast(docs.sparkSession, model)

    def score_batch(rows: pa.RecordBatch) -> list:
        features = hashed_features(rows["text"].to_pylist())
        has_words = features.buckets.sizes() > 0
        _, *scorers = broadcast_model.value
        quality, toxicity = (
            has_words * (scorer.score(features) if scorer else 0.0)
            for scorer in scorers
        )
        return [quality, toxicity, (quality >= threshold) & (toxicity < threshold)]

    return annotate(
        docs, score_batch, "quality_score double, toxicity_score double, kept boolean"
    )


def drop_rejected(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that ``classify`` keeps, with only their original columns."""
    wrapped = docs.select(struct("*").alias("row"), "text")
    return classify(wrapped, model, threshold).where("kept").select("row.*")


def hashed_features(texts: list[str]) -> Features:
    """Return the square root of each hashed word's and word shape's relative frequency per text."""
    chars = code_points(texts)
    shapes = WordShapes(chars).words
    words = split_words(chars, LETTERS).hashes
    flat_indices = [
        terms.owners() * BUCKETS
        + (mix64(terms.values.astype(np.uint64)) % BUCKETS).view(np.int64)
        for terms in (shapes, words)
    ]
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    row_ids, buckets = np.divmod(flat_indices, BUCKETS)
    lengths = np.maximum(shapes.sizes(), words.sizes())
    return Features(
        Ragged(buckets, np.searchsorted(row_ids, np.arange(len(texts) + 1))),
        np.sqrt(counts / lengths[row_ids]).astype(np.float32),
    )


def _compute_votes(rows: pa.RecordBatch, labellers: Mapping[str, Labeller]) -> list:
    shapes = WordShapes(code_points(rows["text"].to_pylist()))
    votes = np.stack([labeller(shapes) for labeller in labellers.values()], axis=1)
    return [map(bytes, votes.astype(np.uint8)), shapes.words.sizes()]


def _vote_matrix(table: pa.Table, num_labellers: int) -> np.ndarray:
    return np.frombuffer(b"".join(table["votes"].to_pylist()), np.uint8).reshape(
        -1, num_labellers
    )


def _featurize_sample(
    sampled_texts: DataFrame, labellers: Mapping[str, Labeller]
) -> pa.Table:
    """Collect the votes, features and flag of each distinct text, in a deterministic order."""
    deduped = sampled_texts.groupBy("text").agg(
        F.max(col("toxic").cast("double")).alias("toxic")
    )

    def featurize(rows: pa.RecordBatch) -> list:
        (buckets, bounds), values = hashed_features(rows["text"].to_pylist())
        list_columns = [
            pa.LargeListArray.from_arrays(bounds, array) for array in (buckets, values)
        ]
        return [
            rows["rank"],
            rows["toxic"],
            _compute_votes(rows, labellers)[0],
            *list_columns,
        ]

    schema = (
        "rank long, toxic double, votes binary, buckets array<int>, values array<float>"
    )
    featurized = map_slices(
        deduped.withColumn("rank", xxhash64("text")), featurize, schema
    )
    sample = featurized.toArrow().sort_by("rank")
    pa.default_memory_pool().release_unused()
    return sample


def _unpack_features(sample: pa.Table) -> Features:
    buckets, values = (sample[name].combine_chunks() for name in ("buckets", "values"))
    bounds = np.cumsum([0, *buckets.value_lengths().to_pylist()])
    return Features(
        Ragged(buckets.flatten().to_numpy(), bounds), values.flatten().to_numpy()
    )
