"""Synthetic test corpora generated from random syllables."""

import random

from tarn.session import create_small_dataframe

SYLLABLES = {
    "aa": "ta ko mi ra ne su lo ki wa".split(),
    "bb": "sch ein ber ung tz ach ö kel".split(),
    "cc": "eau oi qué les tr eux ç an".split(),
    "dd": "да ру ки мо сть ен ов".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "?!",
    "12345",
    "a",
    "😀 \u0000 é",
    "中文字符",
    "x" * 5_000,
]
PYTHON_PLAN_NODES = ("Python", "Pandas", "Arrow")


def generate_words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    """Generate a string of ``n_words`` space-separated random words."""
    return " ".join(generate_words(rng, n_words, language))


def create_text_df(spark, texts):
    """Create a three-partition DataFrame of texts with a sequential ``doc_id`` starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(texts)), "doc_id LONG, text STRING"
    ).repartition(3)


def create_label_df(spark, labels, label_col):
    """Create a DataFrame of integer labels with a sequential ``doc_id`` starting at 0."""
    return create_small_dataframe(
        spark, list(enumerate(labels)), f"doc_id LONG, {label_col} INT"
    )


def collect_sorted(df):
    """Collect the DataFrame and return its rows sorted by ``doc_id``."""
    return sorted(df.collect(), key=lambda row: row.doc_id)
