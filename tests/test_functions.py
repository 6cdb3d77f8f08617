"""Test column expressions on hand-picked values. All personal data is synthetic."""

import hashlib
import random
import time
from datetime import datetime

import pytest
from pyspark.sql.functions import expr, lower, regexp_replace

from tarn.functions import clock, csv_text, json_text, masks, numbers, text
from tests import brute_force
from tests.awkward_tables import MALFORMED_JSON, JSON_VALUES, TEXT_FRAGMENTS
from tests.support import evaluate_column_function


def assert_maps(spark, function, cases, data_type="STRING"):
    assert (
        dict(zip(cases, evaluate_column_function(spark, function, cases, data_type)))
        == cases
    )


def test_standard_cleaning_is_greedy_within_a_line_only(spark):
    cases = {
        None: None,
        "A<br />lost<br />B": "ab",
        "a<br/>\nkept<br/>": "akept",
        "a<b\rc/>d": "abcd",
        "<b>no close</b>": "bno closeb",
        "/> before <": " before ",
        " Don't  12 café ": " dont caf ",
        "$1 <$2": " ",
    }
    assert_maps(spark, text.clean_text, cases)
    assert_maps(spark, lambda value: text.clean_text(text.clean_text(value)), cases)


def test_optimized_regexes_match_reference_regexes(spark):
    def clean_text_reference(value):
        for pattern, replacement in (("<.*/>", ""), ("[^A-Za-z ]+", ""), (" +", " ")):
            value = regexp_replace(value, pattern, replacement)
        return lower(value)

    rng = random.Random(3)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40))) for _ in range(5_000)
    ]
    assert evaluate_column_function(
        spark, text.clean_text, texts
    ) == evaluate_column_function(spark, clean_text_reference, texts)


def test_clean_text_keeping_words_preserves_word_boundaries(spark):
    cases = {"A<br />kept<br />B": "a kept b", "l1\nl2": "l l", "<3 it": "it", "42": ""}
    assert_maps(spark, text.clean_text_keeping_words, cases)


def test_saved_model_tokenization_matches_job_tokenization(spark):
    values = ["A<br />lost<br />B c", " <3  Don't\n", "", "$1 \\ <x"]
    sql_tokens = evaluate_column_function(
        spark, lambda _: expr(text.words_sql("value")), values
    )
    assert sql_tokens == evaluate_column_function(spark, text.words, values)


@pytest.mark.parametrize(
    ("stop_words", "kept"),
    [
        ([], ["do", "dont", "x"]),
        (["do", "don't", "x') OR ('", "\\", "${x}", "é"], ["dont", "x"]),
    ],
)
def test_stop_word_list_accepts_arbitrary_strings(spark, stop_words, kept):
    def extract_terms(value):
        return text.remove_stop_words(text.words(value), stop_words)

    assert evaluate_column_function(spark, extract_terms, ["Do don't x"]) == [kept]


def test_pathological_inputs_run_in_linear_time_without_stack_overflow(spark):
    start_time = time.monotonic()
    brackets = "<a" * 300_000
    quotes = '"' + 'a""' * 300_000
    assert evaluate_column_function(spark, text.clean_text, [brackets]) == [
        "a" * 300_000
    ]
    assert (
        len(
            evaluate_column_function(spark, text.clean_text_keeping_words, [brackets])[
                0
            ]
        )
        == 599_999
    )
    assert evaluate_column_function(
        spark, csv_text.is_well_formed, [quotes, quotes + '"']
    ) == [False, True]
    assert evaluate_column_function(
        spark, csv_text.is_well_formed, ["a," * 300_000]
    ) == [True]
    assert evaluate_column_function(
        spark, json_text.object_fields, ['{"a":"' + '\\"' * 300_000]
    ) == [None]
    assert evaluate_column_function(
        spark, masks.parse_amount, ["1" * 300_000 + "x"]
    ) == [None]
    assert time.monotonic() - start_time < 40


def test_tax_id_masks(spark):
    cpf_cases = {
        "123.456.789-00": "***.***.789-**",
        "12345": "12345",
        "": "",
        None: None,
    }
    assert_maps(spark, masks.mask_cpf, cpf_cases)
    redacted_cases = cpf_cases | {"12345": masks.REDACTED_CPF, "": masks.REDACTED_CPF}
    assert_maps(
        spark,
        lambda value: masks.mask_cpf(value, redact_malformed=True),
        redacted_cases,
    )
    assert_maps(
        spark,
        masks.hide_digits,
        {"12.345.678/0001-90": "**.***.***/****-**", "½²": "½²"},
    )


def test_masks_all_unicode_digits(spark):
    digits = "".join(filter(str.isdecimal, map(chr, range(0x20000))))
    assert evaluate_column_function(spark, masks.hide_digits, [digits]) == [
        "*" * len(digits)
    ]


def test_phone_mask(spark):
    cases = {
        "(11) 99999-9999": "(11) ****-9999",
        "1133334444": "(11) ***-4444",
        "+55 11 99999-9999": "+** ** *****-****",
        "none": "none",
        None: None,
    }
    assert_maps(spark, masks.mask_phone, cases)


def test_hashing_masks(spark):
    assert_maps(spark, masks.pseudonym, {"João Silva": "ID_052b7817", None: None})
    assert_maps(
        spark, masks.digest, {" A@b": hashlib.sha256(b" A@b").hexdigest(), None: None}
    )


def test_amount_bands(spark):
    bands = [band for _, band in masks.AMOUNT_BANDS] + [masks.TOP_BAND]
    cases = {
        "-nan": "10000+",
        "-inf": "0",
        " 1e3\n": "501-1000",
        "1.0d": None,
        "1_0": None,
    }
    for (upper_bound, band), next_band in zip(masks.AMOUNT_BANDS, bands[1:]):
        cases |= {str(upper_bound): band, f"{upper_bound}.01": next_band}
    assert_maps(spark, masks.amount_band, cases)


def test_result_text_truncates_without_scientific_notation(spark):
    cases = {75.0: "75.0", 200 / 3: "66.66", 100.0: "100.0", 0.0: "0.0", 57.3: "57.3"}
    assert_maps(
        spark, numbers.result_text, cases | {1e-5: "0.000", None: None}, "DOUBLE"
    )


def test_periods_round_down_before_epoch_and_ignore_dst(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 500): datetime(1969, 12, 31, 23, 55),
        datetime(2024, 1, 1, 0, 5): datetime(2024, 1, 1, 0, 5),
        datetime(2024, 9, 29, 3, 1): datetime(2024, 9, 29, 3),
    }

    def floor_to_period(timestamp):
        return clock.period_start(clock.period_number(timestamp, 300), 300)

    assert_maps(spark, floor_to_period, cases, "TIMESTAMP_NTZ")


def test_malformed_json_parses_to_null(spark):
    assert_maps(spark, json_text.object_fields, dict.fromkeys(MALFORMED_JSON))


@pytest.mark.parametrize("template", ['{"v": %s}', '{"v": "earlier", "v": %s, "V": 1}'])
def test_json_type_inference(spark, template):
    payloads = [template % value for value in JSON_VALUES]
    cases = {
        raw_json: brute_force.infer_json_type(
            brute_force.parse_json_object(raw_json)["v"]
        )
        for raw_json in payloads
    }

    def infer_field_type(payload):
        return json_text.value_type(
            json_text.field_value(json_text.object_fields(payload), "v")
        )

    assert_maps(spark, infer_field_type, cases)
