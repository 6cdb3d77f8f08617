r"""Vectorised pre-tokenization for byte-level vocabularies.

Produces the same pre-tokens as the following pattern from character class arrays, without creating
a Python object per pre-token::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

from collections.abc import Container, Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from tarn.llm.batches import sizes_to_offsets
from tarn.llm.words import N_CODE_POINTS

SYMBOL, LETTER, NUMBER, SPACE = range(4)
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
# Letters and numbers assigned after Unicode 16.0, which the tokenizers library splits as symbols.
NEWER_CHARACTERS = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D
    107BB-107BF 10940-10959 10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F
    12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3 16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20
    18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6 1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96
    1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4 1E6FE-1E6FF 2B73A-2B73F
    2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""


@cache
def _build_char_class_table() -> np.ndarray:
    codes = np.arange(N_CODE_POINTS, dtype="<u4")
    all_chars = codes.tobytes().decode("utf-32-le", "surrogatepass")
    classes = np.full(N_CODE_POINTS, SYMBOL, np.uint8)
    for char_class, pattern in (
        (LETTER, r"\p{L}+"),
        (NUMBER, r"\p{N}+"),
        (SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    for code_range in NEWER_CHARACTERS.split():
        endpoints = [int(code, 16) for code in code_range.split("-")]
        classes[endpoints[0] : endpoints[-1] + 1] = SYMBOL
    return classes


def _pretoken_starts(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of pre-token start positions, plus one flag for the end of the last text."""
    is_boundary = np.zeros(len(codes) + 1, bool)
    is_boundary[offsets] = True
    classes = _build_char_class_table().take(codes)
    starts = is_boundary.copy()
    starts[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before non-whitespace. A space joins the next token.
    last_spaces = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_boundary[1:-1]
    )
    starts[last_spaces] = True
    starts[last_spaces[codes[last_spaces] == ord(" ")] + 1] = False

    apostrophes = np.flatnonzero((codes == ord("'")) & starts[:-1])
    for suffix in CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, start=1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codes[matches + offset] == ord(letter)]
        starts[matches + 1], starts[matches + 1 + len(suffix)] = False, True
    return starts


def split_words(
    texts: Sequence[str], never_split: Container[str] = ()
) -> tuple[pa.Array, np.ndarray]:
    """Return all pre-tokens and the per-text offsets. Texts in ``never_split`` are left intact."""
    joined = "".join(texts)
    text_offsets = sizes_to_offsets([len(text) for text in texts])
    starts = _pretoken_starts(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), text_offsets
    )
    for i, text in enumerate(texts):
        if text in never_split:
            starts[text_offsets[i] + 1 : text_offsets[i + 1]] = False
    char_offsets = np.flatnonzero(starts)

    utf8_bytes = np.frombuffer(f"{joined} ".encode(), np.uint8)
    byte_offsets = np.flatnonzero(utf8_bytes & 0xC0 != 0x80)[char_offsets]
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(utf8_bytes)]
    pretokens = pa.Array.from_buffers(pa.large_string(), len(char_offsets) - 1, buffers)
    return pretokens, np.searchsorted(char_offsets, text_offsets)
