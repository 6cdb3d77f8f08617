"""Test the pipeline on a synthetic corpus containing toxic, low-quality and duplicate documents."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import assert_true, col, lit

import corpus_pipeline
from tarn.session import create_small_dataframe
from tarn.sources.scratch import stage
from tests.llm.corpora import create_label_df, generate_text, generate_words
from tests.support import assert_same_rows, get_data_file_mtimes

DOCUMENT_SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, kind STRING"
CONFLICTING_COLUMNS = ["score", "grade", "id", "size", "ids", "label", "toxic"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(28)
    clean_texts = [generate_text(rng, rng.randint(100, 200)) for _ in range(200)] + [
        generate_text(rng, 20_000)
    ]
    texts_by_kind = {
        "clean": clean_texts,
        "toxic": [
            f"{generate_text(rng, 50)} vexnog {generate_text(rng, 50)}"
            for _ in range(40)
        ],
        "junk": ["### ".join(generate_words(rng, 80)) for _ in range(40)],
        "copy": [*clean_texts[:10], *(f"{text} again" for text in clean_texts[10:20])],
        "blank": [None, ""],
    }
    labelled_texts = [
        (text, kind) for kind, texts in texts_by_kind.items() for text in texts
    ]
    rows = [
        (
            doc_id,
            text,
            rng.choice(["aa", None]),
            rng.choice(["a", "a", "b", None]),
            kind,
        )
        for doc_id, (text, kind) in enumerate(labelled_texts)
    ]
    rows += [rows[30], (None, generate_text(rng, 100), None, None, "clean")]
    path = tmp_path_factory.mktemp("corpus")
    docs = create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).withColumns(
        dict.fromkeys(CONFLICTING_COLUMNS, lit("mine"))
    )
    docs.write.parquet(f"{path}/documents.parquet")
    quality_labels = create_label_df(
        spark, [int(kind != "junk") for _, kind in labelled_texts], "quality"
    )
    toxic_labels = create_label_df(
        spark, [int(kind == "toxic") for _, kind in labelled_texts], "toxic"
    )
    quality_labels.join(toxic_labels, "doc_id").filter("doc_id % 2 = 1").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.fixture(scope="module")
def results(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows_by_stage = {"input": docs.collect()}
    for name, apply_stage in corpus_pipeline.STAGES:
        docs = stage(apply_stage(spark, docs, folder), name)
        rows_by_stage[name] = docs.collect()
    return rows_by_stage


def test_each_filter_drops_only_targeted_documents(results):
    kind_counts = {
        name: Counter(row.kind for row in results[name]) for name in list(results)[:4]
    }
    assert kind_counts["input"] - kind_counts["toxicity"] == {"toxic": 40}
    assert kind_counts["toxicity"] - kind_counts["quality"] == {"junk": 40, "blank": 2}
    assert kind_counts["near_dedup"] == {"clean": 202}


def test_stages_before_tokenization_preserve_row_values(results):
    for name, _ in corpus_pipeline.STAGES[:-1]:
        assert set(results[name]) <= set(results["input"])


def test_mixing_resamples_sources_by_weight(results):
    before = Counter(row.source for row in results["near_dedup"])
    after = Counter(row.source for row in results["mixing"])
    assert after["a"] < before["a"] and after[None] > before[None]
    assert max(Counter(results["mixing"]).values()) <= 3


def test_every_mixed_row_is_tokenized(results):
    assert Counter(r.doc_id for r in results["bpe"]) == Counter(
        r.doc_id for r in results["mixing"]
    )
    assert all(
        row.round_trips and row.n_tokens == len(row.ids) > 0 for row in results["bpe"]
    )


def test_build_resumes_from_failed_stage(
    spark, folder, results, tmp_path, monkeypatch, capsys
):
    def fail_while_writing(spark, docs, sf_dir):
        return docs.filter(assert_true(col("doc_id") < 0, "deliberate stop").isNull())

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="deliberate stop"
    ):
        stages = [*corpus_pipeline.STAGES[:2], ("near_dedup", fail_while_writing)]
        patch.setattr(corpus_pipeline, "STAGES", stages)
        corpus_pipeline.build(spark, folder, str(tmp_path))
    completed_mtimes = get_data_file_mtimes(
        tmp_path / "toxicity"
    ) | get_data_file_mtimes(tmp_path / "quality")

    monkeypatch.setattr(corpus_pipeline, "start_session", lambda name: spark)
    corpus_pipeline.main([folder, str(tmp_path)])
    assert (
        completed_mtimes
        and completed_mtimes.items() <= get_data_file_mtimes(tmp_path).items()
    )
    assert_same_rows(spark.read.parquet(f"{tmp_path}/bpe"), results["bpe"])
    expected_lines = [
        f"{name}\t{len(results[name])}" for name, _ in corpus_pipeline.STAGES
    ]
    assert capsys.readouterr().out.splitlines() == expected_lines


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    create_small_dataframe(spark, [], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = create_small_dataframe(spark, [], "doc_id LONG, quality INT, toxic INT")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
