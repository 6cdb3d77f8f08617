"""Apply byte-pair encoding (BPE) merges to words, lowest rank first and leftmost on ties."""

import heapq
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from tarn.llm.batches import pack_binary, unpack_binary

# Scanning the rank array is fastest up to this length; beyond it, the quadratic cost dominates.
SHORT_WORD_BYTES = 128
NO_MERGE = np.iinfo(np.uint32).max
ID_BITS = 32


@dataclass(frozen=True)
class MergeTable:
    """BPE merge rules: each byte's token id, plus ``pairs`` and their ``results`` in rank order.

    Each pair is encoded as ``left << ID_BITS | right``.
    """

    byte_ids: np.ndarray
    pairs: np.ndarray
    results: np.ndarray

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.pairs)

    @cached_property
    def _rank_by_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self.pairs.tolist())}

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._index.get_indexer(
            (left.astype(np.int64) << ID_BITS | right).ravel()
        )
        return ranks.astype(np.uint32).reshape(left.shape)

    def merge(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each non-empty word, packed as 32-bit integers."""
        byte_values, offsets = unpack_binary(words, np.uint8)
        tokens = self.byte_ids[byte_values]
        batches = list(self._by_scanning(tokens, offsets))
        for word_idx in np.flatnonzero(np.diff(offsets) > SHORT_WORD_BYTES):
            batches.append(
                (
                    [word_idx],
                    self._by_heap(tokens[offsets[word_idx] : offsets[word_idx + 1]])[
                        None
                    ],
                )
            )
        merged = pa.concat_arrays(
            [pack_binary(ids, np.arange(len(ids) + 1)) for _, ids in batches]
        )
        return merged.take(
            np.argsort(np.concatenate([word_indices for word_indices, _ in batches]))
        )

    def _by_scanning(
        self, tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge short words, yielding (word indices, token ids) batched by final token count.

        Each word has a row of tokens and a contiguous row of ranks for its adjacent pairs. Each
        step scans for the lowest rank, merges that pair and recomputes the two neighboring ranks.
        Steps are vectorized across all words with the same token count, longest first.
        """
        lengths = np.diff(offsets)
        max_length = lengths.max(initial=1, where=lengths <= SHORT_WORD_BYTES)
        word_indices = np.zeros(0, np.int64)
        parts = np.zeros((0, max_length), np.int32)
        ranks = np.zeros((0, max_length - 1), np.uint32)
        for width in range(max_length, 0, -1):
            new_indices = np.flatnonzero(lengths == width)
            new_parts = tokens[offsets[new_indices, None] + np.arange(width)]
            word_indices = np.concatenate([word_indices, new_indices])
            parts = np.concatenate([parts, new_parts])
            if width == 1:
                yield word_indices, parts
                return
            ranks = np.concatenate(
                [ranks, self._ranks(new_parts[:, :-1], new_parts[:, 1:])]
            )

            positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(word_indices)), positions]
            can_merge = min_ranks != NO_MERGE
            yield word_indices[~can_merge], parts[~can_merge]

            keep_mask = (np.arange(width) != positions[:, None]) & can_merge[:, None]
            word_indices = word_indices[can_merge]
            positions = positions[can_merge]
            merged_ids = self.results[min_ranks[can_merge]]
            parts = parts[keep_mask].reshape(len(word_indices), width - 1)
            ranks = ranks[keep_mask[:, :-1]].reshape(len(word_indices), width - 2)
            parts[np.arange(len(word_indices)), positions] = merged_ids
            for neighbors in (positions - 1, positions):
                rows = np.flatnonzero((neighbors >= 0) & (neighbors < width - 2))
                cols = neighbors[rows]
                ranks[rows, cols] = self._ranks(
                    parts[rows, cols], parts[rows, cols + 1]
                )

    def _by_heap(self, tokens: np.ndarray) -> np.ndarray:
        """Apply the same merges in O(n log n) using a heap, for the rare long word."""
        parts, n_tokens = tokens.tolist(), len(tokens)
        prev_pos = list(range(-1, n_tokens))
        next_pos = list(range(1, n_tokens + 1))
        pair_ranks = [*self._ranks(tokens[:-1], tokens[1:]).tolist(), NO_MERGE]
        heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank != NO_MERGE]
        heapq.heapify(heap)
        while heap:
            rank, pos = heapq.heappop(heap)
            if pair_ranks[pos] != rank:
                continue
            removed_pos = next_pos[pos]
            parts[pos], parts[removed_pos] = int(self.results[rank]), -1
            pair_ranks[pos] = pair_ranks[removed_pos] = NO_MERGE
            next_pos[pos] = next_pos[removed_pos]
            prev_pos[next_pos[pos]] = pos
            for left in (prev_pos[pos], pos):
                if left >= 0 and next_pos[left] < n_tokens:
                    pair = parts[left] << ID_BITS | parts[next_pos[left]]
                    pair_ranks[left] = self._rank_by_pair.get(pair, NO_MERGE)
                    if pair_ranks[left] != NO_MERGE:
                        heapq.heappush(heap, (pair_ranks[left], left))
        return np.array([part for part in parts if part >= 0], np.int32)
