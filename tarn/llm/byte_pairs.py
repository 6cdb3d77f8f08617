"""Byte-level BPE encoding and decoding of a text column, with a given vocabulary.

Encoding runs within each partition and needs no shuffle. The vocabulary is broadcast once, and
merges are vectorized over the distinct words in each slice of texts.
"""

import hashlib
import json
import os
import re
from dataclasses import dataclass
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import size

from tarn.functions.names import column
from tarn.llm.batches import (
    sizes_to_offsets,
    map_column,
    pack_binary,
    struct_array,
    unpack_binary,
    with_mapped_columns,
)
from tarn.llm.merges import ID_BITS, MergeTable
from tarn.llm.word_split import split_words

DEFAULT_VOCABULARY = "byte_bpe_50k.json"
# Words are deduplicated within a slice of this size, so BPE runs once per distinct word.
ENCODE_SLICE_BYTES = 1 << 20


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: itself if visible, else a code point from U+0100 up."""
    fallback_code_points = iter(range(0x100, 0x200))
    return [
        (
            symbol
            if symbol.isprintable() and symbol != " "
            else chr(next(fallback_code_points))
        )
        for symbol in map(chr, range(0x100))
    ]


def _require_plain_byte_level(config: dict) -> None:
    """Raise ``ValueError`` for unsupported settings that would affect tokenization."""
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config["normalizer"]
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(name) for name in model_options)
        or any(
            token.get(name)
            for token in config["added_tokens"]
            for name in token_options
        )
    ):
        raise ValueError(
            "Only byte-level BPE without normalisation or affixes is supported"
        )


@dataclass(frozen=True)
class Vocabulary:
    """BPE merges, the bytes for each token id, and added tokens, which are matched literally."""

    merges: MergeTable
    token_bytes: list[bytes]
    added: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a ``tokenizer.json`` file, defaulting to the vocabulary in ``TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        ids = config["model"]["vocab"]
        symbols = _byte_symbols()
        pairs = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        ]
        merges = MergeTable(
            byte_ids=np.array([ids[symbol] for symbol in symbols], np.int32),
            pairs=np.array([ids[a] << ID_BITS | ids[b] for a, b in pairs], np.int64),
            results=np.array([ids[a + b] for a, b in pairs], np.int32),
        )
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        symbol_to_byte = {symbol: byte for byte, symbol in enumerate(symbols)}
        id_to_bytes = {
            token_id: (
                token.encode()
                if token in added
                else bytes(map(symbol_to_byte.get, token))
            )
            for token, token_id in (ids | added).items()
        }
        return cls(
            merges,
            [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
            added,
        )

    @cached_property
    def _added_pattern(self) -> re.Pattern:
        longest_first = sorted(self.added, key=len, reverse=True)
        return re.compile(f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})")

    @cached_property
    def _spellings(self) -> pa.Array:
        return pa.array([*self.token_bytes, b""], pa.binary())

    def _packed_ids(self, words: pa.Array) -> pa.Array:
        ids = np.array(list(self.added.values()), np.int32)
        indices = pc.index_in(words, pa.array(self.added.keys(), words.type))
        added_ids = pack_binary(ids, np.arange(len(ids) + 1)).take(indices)
        return pc.coalesce(added_ids, self.merges.merge(words))

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a slice of texts into lists of token ids."""
        segments = [self._added_pattern.split(text or "") for text in texts.to_pylist()]
        words, word_offsets = split_words(
            list(chain.from_iterable(segments)), self.added
        )
        word_offsets = word_offsets[
            sizes_to_offsets([len(parts) for parts in segments])
        ].astype(np.int32)
        dict_encoded = words.dictionary_encode()
        merged = self._packed_ids(dict_encoded.dictionary).take(dict_encoded.indices)
        ids, offsets = unpack_binary(
            pc.binary_join(pa.ListArray.from_arrays(word_offsets, merged), b""), "i4"
        )
        return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode a slice of token id lists into texts."""
        unknown_id = len(self.token_bytes)
        ids, offsets = _flatten_ids(id_lists, unknown_id)
        tokens = self._spellings.take(
            np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
        )
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _flatten_ids(id_lists: pa.Array, null_id: int) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    ).astype(np.int32)
    return id_lists.flatten().fill_null(null_id).to_numpy(), offsets


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation, adding or replacing ``ids`` and ``n_tokens``.

    The ids match the tokenizers library with ``add_special_tokens=False``: added tokens in the text
    map to their ids, and nothing is prepended or appended. Null or empty text produces no tokens.
    All rows are preserved.
    """
    spark = docs.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    ids = map_column(
        spark,
        column(text_col),
        lambda texts: broadcast_vocab.value.encode(texts),
        "ARRAY<INT>",
        ENCODE_SLICE_BYTES,
    )
    return docs.withColumn("ids", ids).withColumn("n_tokens", size("ids").cast("long"))


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode token ids to text, adding or replacing the ``decoded`` column.

    Added tokens are included in the output. Unknown and null ids are skipped, invalid UTF-8 becomes
    U+FFFD, and a null or empty array decodes to an empty string. All rows are preserved.
    """
    spark = df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)
    texts = map_column(
        spark,
        column(ids_col),
        lambda id_lists: broadcast_vocab.value.decode(id_lists),
        "STRING",
    )
    return df.withColumn("decoded", texts)


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task, not two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = broadcast_vocab.value.encode(texts)
        return struct_array(
            ids=ids,
            n_tokens=ids.value_lengths(),
            decoded=broadcast_vocab.value.decode(ids),
        )

    schema = "ids ARRAY<INT>, n_tokens LONG, decoded STRING"
    return with_mapped_columns(
        docs, column(text_col), encode_and_decode, schema, ENCODE_SLICE_BYTES
    )


def _sha256_digests(id_lists: pa.Array) -> pa.Array:
    ids, offsets = _flatten_ids(id_lists, 0)
    sequences = np.split(ids.astype("<u4"), offsets[1:-1])
    return pa.array([hashlib.sha256(sequence).hexdigest() for sequence in sequences])


def ids_digest(spark: SparkSession, ids: Column) -> Column:
    """Return the SHA-256 hex digest of ``ids`` in the token file format (little-endian uint32)."""
    return map_column(spark, ids, _sha256_digests, "STRING")
