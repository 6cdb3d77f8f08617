"""Test license detection on synthetic documents, including deliberately modified license texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tarn.llm import alignment
from tarn.llm.license_templates import MIT_TEXT, STANDARD_TEMPLATES, Template
from tarn.llm.licenses import TemplateIndex, scan_licenses
from tarn.llm.queries import license_matches
from tarn.llm.words import Characters, Words, rolling_hashes
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    create_text_df,
)
from tests.support import read_table_rows

TEMPLATE_INDEX = TemplateIndex(STANDARD_TEMPLATES)
ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def scan(*texts):
    return TEMPLATE_INDEX.scan(pa.array(texts), 0.75).to_pylist()


def tokenize_texts(*texts):
    return Words.of(Characters.of(pa.array(texts)))


def test_winnowing_selects_minimum_hash_per_window_within_each_text():
    rng = random.Random(13)
    texts = [generate_text(rng, n_words) for n_words in (0, 2, 50, 3, 5, 200)]
    expected = set()
    for text in texts:
        code_points = np.array([ord(char) for char in text.replace(" ", "")], np.uint32)
        hashes = rolling_hashes(code_points, alignment.KGRAM_LENGTH).tolist()
        window_size = alignment.WINNOW_WINDOW_SIZE
        expected |= {
            min(hashes[i : i + window_size])
            for i in range(len(hashes) - window_size + 1)
        }
    assert set(alignment.winnow(tokenize_texts(*texts))[0].tolist()) == expected


@pytest.mark.parametrize("seed", range(30))
def test_banded_alignment_score_matches_smith_waterman_within_band(seed):
    rng = np.random.default_rng(seed)
    template = rng.integers(0, 4, 12)
    text = rng.integers(0, 4, 25)
    diagonal = int(rng.integers(-3, 15))
    band = int(rng.integers(1, 30))
    scores = np.zeros((13, 26), int)
    for i in range(12):
        for j in range(max(diagonal + i - band, 0), min(diagonal + i + band + 1, 25)):
            match_score = scores[i, j] + (2 if template[i] == text[j] else -1)
            scores[i + 1, j + 1] = max(
                0, match_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
            )
    assert alignment.align(template, text, diagonal, band)[0] == scores.max()


def test_detects_correct_license_for_every_template():
    rng = random.Random(14)
    for template in STANDARD_TEMPLATES:
        prefix = f"😀 {generate_text(rng, 30)}\n"
        ((match,),) = scan(f"{prefix}{template.text.strip()}\n{generate_text(rng, 30)}")
        assert (match["license"], match["coverage"]) == (template.license, 1.0)
        assert match["start"] == len(prefix) and len(match["spans"]) == 1


def test_edited_license_reports_partial_coverage_and_matched_spans():
    tokens = MIT_TEXT.upper().split()
    edited = [*tokens[:40], "PLUS", "SOME", "WORDS", *tokens[40:100], *tokens[120:]]
    text = "// " + "\n// ".join(edited)
    ((match,),) = scan(text)
    assert match["license"] == "MIT" and 0.86 < match["coverage"] < 0.89
    assert len(match["spans"]) == 2
    assert not any(
        "PLUS" in text[span["start"] : span["end"]] for span in match["spans"]
    )


def test_near_misses_are_not_matched():
    near_misses = [
        "Released under the Acme License.",
        "Licensed under the Apache License, Version 1.1.",
        "All rights are fully reserved for guests",
        " ".join(MIT_TEXT.split()[:50]),
    ]
    assert scan(*near_misses) == [[]] * len(near_misses)


def test_reports_every_occurrence_of_repeated_notice():
    (matches,) = scan("All rights reserved. " * 50)
    assert [match["start"] for match in matches] == list(range(0, 21 * 50, 21))


def test_scan_handles_edge_cases_duplicates_and_column_conflicts(spark):
    long_text = f"All rights reserved. {generate_text(random.Random(15), 150_000)} Licensed under CC BY-SA 4.0"
    docs = create_text_df(spark, [*EDGE_CASE_TEXTS, long_text, long_text]).withColumn(
        "matches", lit(1)
    )
    *edge_case_rows, first, second = collect_sorted(scan_licenses(docs))
    assert all(
        (row.licenses, row.coverage, row.matches) == ([], 0.0, [])
        for row in edge_case_rows
    )
    assert (
        first.licenses == ["CC-BY-SA-4.0", ALL_RIGHTS_RESERVED]
        and first.matches == second.matches
    )
    assert first.matches[1].end == len(long_text)
    assert scan_licenses(create_text_df(spark, [])).collect() == []


def test_custom_templates_break_ties_by_order_and_require_minimum_length(spark):
    duplicate_templates = [
        Template(name, "notice", "For the use of members only") for name in ("B", "A")
    ]
    docs = create_text_df(spark, ["for the USE of members only!"])
    assert scan_licenses(docs, duplicate_templates).first().licenses == ["B"]
    with pytest.raises(ValueError, match="at least 17 letters"):
        TemplateIndex([Template("X", "notice", "Too short")])


def test_detects_license_notices_in_sample_data(spark, sample_tables):
    notices = {
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        ALL_RIGHTS_RESERVED: "All rights reserved",
        "MIT": "MIT License",
    }
    expected = {
        row["doc_id"]: [
            name for name, notice in notices.items() if notice in row["text"]
        ]
        for row in read_table_rows(sample_tables, "documents")
    }
    actual = (
        license_matches(spark, sample_tables).select("doc_id", "licenses").collect()
    )
    assert dict(actual) == expected and any(expected.values())
