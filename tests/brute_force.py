"""Naive Python reference implementations of logic SQL cannot express, independent of the library."""

import json
import re
from collections import defaultdict
from datetime import datetime

from tests.support import read_table_rows


def extract_terms(review, stop_words):
    cleaned_lines = []
    for line in re.split("[\n\r\x85\u2028\u2029]", review):
        start, end = line.find("<"), line.rfind("/>")
        cleaned_lines.append(
            line[:start] + line[end + 2 :] if 0 <= start < end else line
        )
    letters = "".join(
        c for c in "".join(cleaned_lines) if c == " " or (c.isascii() and c.isalpha())
    )
    return [word for word in letters.lower().split() if word not in stop_words]


def stop_words(folder):
    return {row["word"] for row in read_table_rows(folder, "stop_words")}


def read_tokenized_reviews(folder):
    """Return the reviews with non-null text, each with its tokens added as ``terms``."""
    stop_list = stop_words(folder)
    rows = (
        row for row in read_table_rows(folder, "reviews") if row["review"] is not None
    )
    return [row | {"terms": extract_terms(row["review"], stop_list)} for row in rows]


def read_documents(folder):
    return [
        row for row in read_tokenized_reviews(folder) if row["sentiment"] is not None
    ]


def read_usable_documents(folder):
    return [
        row
        for row in read_documents(folder)
        if row["sentiment"] in ("positive", "negative")
    ]


def murmur3(data, seed):
    """Compute the signed 32-bit MurmurHash3 (x86 variant)."""
    mask = 0xFFFFFFFF

    def rotate_left(value, bits):
        return (value << bits | value >> (32 - bits)) & mask

    state = seed
    for offset in range(0, len(data), 4):
        block = data[offset : offset + 4]
        word = int.from_bytes(block, "little")
        state ^= rotate_left(word * 0xCC9E2D51 & mask, 15) * 0x1B873593 & mask
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) & mask
    state ^= len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        state = (state ^ state >> shift) * factor & mask
    return state - (state >> 31 << 32)


def bucket_of(term):
    return murmur3(term.encode(), 42) % 250


def read_csv_lines_by_file(folder):
    """Return the sorted (line_no, line_text) pairs of each file, keyed by file ID."""
    files = defaultdict(list)
    for row in read_table_rows(folder, "review_lines"):
        files[row["file_id"]].append((row["line_no"], row["line_text"]))
    return {file_id: sorted(lines) for file_id, lines in files.items()}


def parse_multiline_records(lines):
    """The accepted (line_no, n_lines, review, sentiment) of a file, read character by character."""
    header = lines[0][1].removeprefix("\ufeff")
    if not header.isascii() or header.lower() != "review,sentiment":
        return
    state = "start"
    fields = []
    first_line_no = None
    n_lines = 0
    for line_no, text in lines[1:]:
        if state == "quoted":
            fields[-1] += "\n"
            n_lines += 1
        elif text == "":
            continue
        else:
            state = "start"
            fields = [""]
            first_line_no = line_no
            n_lines = 1
        for character in text:
            if state == "quoted" and character == '"':
                state = "closed"
            elif state == "quoted":
                fields[-1] += character
            elif character == ",":
                state = "start"
                fields.append("")
            elif character == '"' and state != "plain":
                fields[-1] += '"' * (state == "closed")
                state = "quoted"
            elif character == '"' or state == "closed":
                return
            else:
                state = "plain"
                fields[-1] += character
        if state != "quoted" and len(fields) == 2:
            yield first_line_no, n_lines, fields[0] or None, fields[1] or None


def parse_json_object(payload):
    """Parse the payload into a dict, or return None if it is not a strictly valid JSON object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        parsed = json.loads(payload, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def infer_json_type(value):
    if type(value) is int and -(2**63) <= value < 2**63:
        return "bigint"
    type_names = {
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "struct",
        type(None): None,
    }
    return type_names.get(type(value), "double")


def parse_review_message(payload):
    """(verdict, review_id, review, sentiment, posted_at) of a message of the review feed."""
    message = parse_json_object(payload)
    if message is None:
        return "bad_json", None, None, None, None
    str_fields = {
        name: value for name, value in message.items() if isinstance(value, str)
    }
    if (
        infer_json_type(message.get("review_id")) != "bigint"
        or "review" not in str_fields
    ):
        return "bad_fields", None, None, None, None
    try:
        posted_at = datetime.strptime(
            str_fields.get("posted_at", ""), "%Y-%m-%dT%H:%M:%SZ"
        )
    except ValueError:
        posted_at = None
    return (
        "ok",
        message["review_id"],
        str_fields["review"],
        str_fields.get("sentiment"),
        posted_at,
    )
