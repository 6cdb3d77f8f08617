"""Test mixed-language identification on synthetic languages and held-out sample documents."""

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from tarn.llm import languages
from tarn.llm.languages import LanguageProfiles, fit_mixture
from tarn.llm.queries import language_mixtures
from tarn.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    collect_sorted,
    generate_text,
    create_text_df,
)
from tests.support import read_table_rows

LABELLED_TEXT_SCHEMA = "text STRING, lang STRING"


@pytest.fixture(scope="module")
def profiles(spark):
    rng = random.Random(3)
    rows = [
        (generate_text(rng, 200, lang), lang) for lang in SYLLABLES for _ in range(30)
    ]
    rows += [
        (None, "aa"),
        ("", "empty"),
        ("123", "digits"),
        (generate_text(rng, 50), None),
    ]
    return LanguageProfiles.fit(
        create_small_dataframe(spark, rows, LABELLED_TEXT_SCHEMA).repartition(3)
    )


def test_fit_ignores_null_labels_and_texts_without_letters(profiles):
    assert profiles.languages == tuple(SYLLABLES)


def test_save_and_load_preserves_predictions(spark, profiles, tmp_path):
    profiles.save(spark, path := str(tmp_path / "model"))
    docs = create_text_df(
        spark,
        [
            *EDGE_CASE_TEXTS,
            *(generate_text(random.Random(4), 30, lang) for lang in SYLLABLES),
        ],
    )
    loaded = LanguageProfiles.load(spark, path)
    assert collect_sorted(loaded.identify(docs)) == collect_sorted(
        profiles.identify(docs)
    )


def test_fit_mixture_converges_to_maximum_likelihood():
    rng = np.random.default_rng(0)
    likelihoods = rng.random((40, 2)) ** 4 + 1e-3
    counts = rng.integers(1, 9, 40).astype(float)
    grid = np.linspace(0, 1, 2001)
    optimum = grid[(counts @ np.log(likelihoods @ [grid, 1 - grid])).argmax()]
    assert fit_mixture(likelihoods, counts, 1e-9)[0][0] == pytest.approx(
        optimum, abs=1e-3
    )


def test_identifies_languages_and_proportions_per_document(spark, profiles):
    rng = random.Random(4)
    word_counts = [
        {"aa": 300},
        {"bb": 8},
        {"aa": 300, "cc": 90},
        {"bb": 60, "cc": 200, "dd": 99},
    ]
    word_counts.append({"aa": 30_000, "dd": 90_000})
    doc_segments = [
        {lang: generate_text(rng, n, lang) for lang, n in counts.items()}
        for counts in word_counts
    ]
    docs = create_text_df(
        spark, [" ".join(segments.values()) for segments in doc_segments]
    )
    for row, segments in zip(collect_sorted(profiles.identify(docs)), doc_segments):
        proportions = {
            lang: len(text) / sum(map(len, segments.values()))
            for lang, text in segments.items()
        }
        assert dict(row.languages) == pytest.approx(proportions, abs=0.05)
        assert row.lang_pred == max(proportions, key=proportions.get)
        assert row.score == pytest.approx(max(proportions.values()), abs=0.05)


def test_higher_penalty_selects_fewer_languages(spark, profiles):
    rng = random.Random(5)
    docs = create_text_df(
        spark, [f"{generate_text(rng, 300, 'aa')} {generate_text(rng, 20, 'bb')}"]
    )
    assert len(profiles.identify(docs).first().languages) == 2
    assert len(profiles.identify(docs, penalty_per_letter=1).first().languages) == 1


def test_identify_handles_edge_cases_duplicates_and_column_conflicts(spark, profiles):
    extra_columns = {
        "score": lit("x"),
        "_result": lit(1),
        "a.b": lit(2),
        "lang": lit("cc"),
    }
    docs = create_text_df(spark, EDGE_CASE_TEXTS).withColumns(extra_columns)
    rows = collect_sorted(profiles.identify(docs.union(docs)))
    assert rows[::2] == rows[1::2]
    for row, text in zip(rows[::2], EDGE_CASE_TEXTS, strict=True):
        assert (row["_result"], row["a.b"]) == (1, 2)
        if any(char.isalpha() for char in text or ""):
            assert row.lang_pred in SYLLABLES and 0 < row.score <= 1
        else:
            assert (row.lang_pred, row.score, row.languages) == ("und", 0.0, [])


def test_language_ties_are_broken_alphabetically(spark):
    identical_profiles = LanguageProfiles.fit(
        create_small_dataframe(
            spark, [("tako", "b"), ("tako", "a")], LABELLED_TEXT_SCHEMA
        )
    )
    row = identical_profiles.identify(create_text_df(spark, ["tako"])).first()
    assert (row.lang_pred, row.score) == ("a", 0.5)


def test_handles_empty_input_and_empty_training_data(spark, profiles):
    assert profiles.identify(create_text_df(spark, [])).collect() == []
    empty_profiles = LanguageProfiles.fit(
        create_small_dataframe(spark, [], LABELLED_TEXT_SCHEMA)
    )
    assert (
        empty_profiles.identify(create_text_df(spark, ["tako"])).first().lang_pred
        == "und"
    )


def test_fit_rejects_too_many_languages(spark, monkeypatch):
    monkeypatch.setattr(languages, "MAX_LANGUAGES", 1)
    with pytest.raises(ValueError, match="at most 1 languages"):
        LanguageProfiles.fit(
            create_small_dataframe(
                spark, [("ta", "a"), ("ko", "b")], LABELLED_TEXT_SCHEMA
            )
        )


def test_held_out_accuracy_on_sample_data(spark, sample_tables):
    true_labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(sample_tables, "documents")
    }
    rows = language_mixtures(spark, sample_tables).collect()
    assert len(rows) == len(true_labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert (
        np.mean(
            [row.lang_pred == true_labels[row.doc_id] for row in rows if row.held_out]
        )
        > 0.98
    )
