"""Test BPE for parity with the tokenizers library and lossless round trips on synthetic text."""

import hashlib
import os
import random
import struct
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tarn.llm import byte_pairs, merges
from tarn.llm.queries import token_round_trip
from tarn.llm.word_split import split_words
from tarn.session import create_small_dataframe
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    generate_text,
    create_text_df,
)
from tests.support import read_table_rows

TOKENIZER_DIR = os.environ["TOKENIZER_DIR"]
REFERENCE_TOKENIZER = Tokenizer.from_file(
    f"{TOKENIZER_DIR}/{byte_pairs.DEFAULT_VOCABULARY}"
)
VOCABULARY = byte_pairs.Vocabulary.load()
EDGE_CASE_FRAGMENTS = [
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "\xa0",
    "aa",
    "1",
]
EDGE_CASE_FRAGMENTS += ["<|endoftext|>", "<|"]


def library_ids(text):
    return REFERENCE_TOKENIZER.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(), max_size=12).map("".join)
)
def test_encode_matches_reference_and_round_trips(text):
    ids = VOCABULARY.encode(pa.array([text]))
    assert ids.to_pylist() == [library_ids(text)]
    assert VOCABULARY.decode(ids).to_pylist() == [text]


def test_encode_matches_reference_for_short_edge_case_sequences():
    alphabet = [*"'sle r1!\né", "<|endoftext|>"]
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(alphabet, repeat=length)
    ]
    assert VOCABULARY.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_pre_tokenization_matches_reference_across_code_points():
    code_points = [*range(0xD800), *range(0xE000, 0x40000)]
    text = "".join(f"a{chr(code_point)}1" for code_point in code_points)
    ends = [
        end for _, (_, end) in REFERENCE_TOKENIZER.pre_tokenizer.pre_tokenize_str(text)
    ]
    assert split_words([text])[0].to_pylist() == [
        text[a:b] for a, b in zip([0, *ends], ends)
    ]


@pytest.mark.parametrize("short", [1, 20, 1_000])
def test_scan_and_heap_merges_match_reference(monkeypatch, short):
    monkeypatch.setattr(merges, "SHORT_WORD_BYTES", short)
    rng = random.Random(6)
    alphabets = rng.choices(["aeht", "a", "=-", "01", " ", "éö"], k=300)
    texts = [
        "".join(rng.choices(alphabet, k=rng.randint(1, 200))) for alphabet in alphabets
    ]
    assert VOCABULARY.encode(pa.array(texts)).to_pylist() == list(
        map(library_ids, texts)
    )


def test_round_trip_handles_edge_cases_duplicates_and_column_conflicts(spark):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 100_000, "bb"),
        generate_text(rng, 20_000).replace(" ", ""),
    ] * 2
    docs = create_text_df(spark, texts).withColumns(
        {"ids": lit("x"), "decoded": lit(1)}
    )
    rows = collect_sorted(
        byte_pairs.decode(byte_pairs.encode(docs, VOCABULARY), VOCABULARY)
    )
    assert [row.ids for row in rows] == [library_ids(text) for text in texts]
    assert [row.decoded for row in rows] == [text or "" for text in texts]
    assert all(row.n_tokens == len(row.ids) for row in rows)
    assert collect_sorted(byte_pairs.round_trip(docs, VOCABULARY)) == rows


def test_decode_matches_reference_for_arbitrary_ids(spark):
    rng = random.Random(8)
    id_lists = [
        [rng.randrange(rng.choice([256, 51_000])) for _ in range(20)]
        for _ in range(200)
    ]
    encoded = create_small_dataframe(
        spark, enumerate([*id_lists, None, [None, -1]]), "doc_id LONG, ids ARRAY<INT>"
    )
    expected = [
        REFERENCE_TOKENIZER.decode(ids, skip_special_tokens=False) for ids in id_lists
    ]
    assert [
        r.decoded for r in collect_sorted(byte_pairs.decode(encoded, VOCABULARY))
    ] == [*expected, "", ""]


def test_empty_input_returns_no_rows(spark):
    encoded = byte_pairs.encode(create_text_df(spark, []), VOCABULARY)
    assert byte_pairs.decode(encoded, VOCABULARY).collect() == []


def test_rejects_non_byte_level_vocabulary():
    with pytest.raises(ValueError, match="byte-level"):
        byte_pairs.Vocabulary.load(f"{TOKENIZER_DIR}/word_bpe_49k.json")


def test_digests_match_reference_on_sample_data(spark, sample_tables):
    expected = []
    for row in read_table_rows(sample_tables, "documents"):
        ids = library_ids(row["text"])
        payloads = struct.pack(f"<{len(ids)}I", *ids), row["text"].encode()
        digests = (hashlib.sha256(payload).hexdigest() for payload in payloads)
        expected.append((row["doc_id"], len(ids), *digests))
    assert collect_sorted(token_round_trip(spark, sample_tables)) == sorted(expected)
