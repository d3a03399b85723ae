"""Test naive Bayes language ID against a reference implementation and on held-out documents."""

import math
import re
import zlib
from collections import Counter

import pytest

from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import collect_sorted_rows, get_sample_dir, make_df
from wardmill.llm import jobs, language_id
from wardmill.llm.language_id import identify, train

SCHEMA = "lang string, text string"


def extract_char_ngrams(text: str) -> list[str]:
    padded = [f"   {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    return [
        w[end - n : end]
        for w in padded
        for end in range(4, len(w) + 1)
        for n in range(1, 5)
    ]


def test_scores_match_unhashed_naive_bayes(spark):
    rows = [("xx", "Abba, cab!"), ("xx", "bad dab"), ("yy", "dada 12 cad")]
    text, class_scores = "Dab CAD a", {}
    for language in ("xx", "yy"):
        class_samples = [sample for label, sample in rows if label == language]
        ngram_counts = Counter(
            ngram for sample in class_samples for ngram in extract_char_ngrams(sample)
        )
        total = ngram_counts.total() + 0.5 * 2**language_id.BUCKET_BITS
        class_scores[language] = len(class_samples) * math.prod(
            (ngram_counts[g] + 0.5) / total for g in extract_char_ngrams(text)
        )
    (language,), (score,) = train(make_df(spark, SCHEMA, rows)).predict([text])
    assert language == max(class_scores, key=class_scores.get)
    assert score == pytest.approx(
        class_scores[language] / sum(class_scores.values()), abs=1e-4
    )


def test_predicts_language_of_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    ground_truth = jobs.read_table(spark, data_dir, "documents").select(
        "doc_id", "lang"
    )
    rows = (
        jobs.document_languages(spark, data_dir).join(ground_truth, "doc_id").collect()
    )
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    is_correct = [row.lang == row.lang_pred for row in rows if row.held_out]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_handles_edge_case_rows(spark):
    greek = prose(2, 100_000, "κα λο μη πε".split())
    rows = [
        ("b", prose(1)),
        ("a", prose(1)),
        ("el", greek),
        (None, greek),
        ("none", None),
    ]
    train_docs = with_conflicting_columns(make_df(spark, SCHEMA, rows))
    texts = [
        None,
        "",
        "12 ?! 😀",
        prose(3),
        (3, prose(3)),
        (None, f"{prose(4, 3000)} {greek}"),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    model = train(train_docs)
    assert model.languages == ["a", "b", "el"]
    assert collect_sorted_rows(
        identify(docs, model), "doc_id", "lang_pred", "score"
    ) == [
        (None, "el", 1.0),
        *[(doc_id, "und", 0.0) for doc_id in range(3)],
        *[(3, "a", 0.5)] * 2,
    ]
    assert identify(docs.limit(0), model).count() == 0
    assert set(
        collect_sorted_rows(identify(docs, train(train_docs.limit(0))), "lang_pred")
    ) == {("und",)}


def test_rejects_model_too_large_to_broadcast(spark):
    rows = [(str(i), "a") for i in range(language_id.MAX_LANGUAGES + 1)]
    with pytest.raises(ValueError, match="at most"):
        train(make_df(spark, SCHEMA, rows))
