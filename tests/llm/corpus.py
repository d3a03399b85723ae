"""Helpers for building small test corpora. All text in these tests is synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

SYLLABLES = "ba ce di fo gu ha ki lo mu ne pa ri so tu va wé".split()

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMN_NAMES = (
    "kept score kind row row_key edits digest key weight length start end component words trial "
    "n_words n_replaced sequence_id containment lang_pred quality_score found owner a.b c`d"
).split()


def prose(seed: int, words: int = 120, syllables: list[str] = SYLLABLES) -> str:
    """Generate sentences of synthetic words. Texts from different seeds share no phrases."""
    rng = random.Random(seed)
    generated_words = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    ]
    return " ".join(
        word + "." * (i % 11 == 10) for i, word in enumerate(generated_words)
    )


def replace_random_words(text: str, n_replacements: int, seed: int) -> str:
    """Replace ``n_replacements`` randomly chosen words with new, unique words."""
    words = text.split()
    for i in random.Random(seed).sample(range(len(words)), n_replacements):
        words[i] = f"new{seed}x{i}"
    return " ".join(words)


def documents(spark: SparkSession, rows: list) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` tuples or plain texts, whose id is their index."""
    pairs = [row if isinstance(row, tuple) else (i, row) for i, row in enumerate(rows)]
    return make_df(spark, "doc_id long, text string", pairs)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``CONFLICTING_COLUMN_NAMES`` with the literal value ``mine``."""
    return df.select(
        "*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the DataFrame's physical plan as a string."""
    df.explain()
    return capsys.readouterr().out
