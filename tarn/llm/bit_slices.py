"""Bit-sliced index arithmetic, following Rinfret, O'Neil and O'Neil (SIGMOD 2001).

A column of unsigned integers is stored as an array of shape ``(slices, ..., words)``. Slice ``i``
is a bitmap of the rows whose value has bit ``i`` set, so one word operation processes 64 rows. The
middle axes index independent columns, such as one per query.
"""

import numpy as np

WORD_BITS = 64


def to_bitmap(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis of ``flags`` into 64-bit words."""
    padding = [(0, 0)] * (flags.ndim - 1) + [(0, -flags.shape[-1] % WORD_BITS)]
    packed_bytes = np.packbits(np.pad(flags, padding), axis=-1, bitorder="little")
    return np.ascontiguousarray(packed_bytes).view(np.uint64)


def to_flags(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack bitmaps into one boolean per row, including padding."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    """Convert non-negative ``values``, whose last axis indexes rows, to bit slices."""
    n_slices = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [to_bitmap((values >> bit & 1).astype(bool)) for bit in range(n_slices)]
    )


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add two bit-sliced columns row-wise using a ripple-carry adder."""
    if len(left) < len(right):
        left, right = right, left
    total = np.zeros((len(left) + 1, *left.shape[1:]), np.uint64)
    carry = total[-1]
    for bit, bitmap in enumerate(left):
        half_sum = bitmap ^ right[bit] if bit < len(right) else bitmap
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        if bit < len(right):
            carry |= bitmap & right[bit]
    return total if carry.any() else total[:-1]


def _sum_selected_columns(columns: np.ndarray, mask: np.ndarray) -> np.ndarray:
    """Sum the columns selected by each row of ``mask``. The last column must be all zeros."""
    n_terms = max(int(mask.sum(axis=1).max()), 1)
    indices = np.argsort(~mask, axis=1, kind="stable")[:, :n_terms]
    terms = columns[:, np.where(np.take_along_axis(mask, indices, 1), indices, -1).T]
    unpaired_terms = []
    while (count := terms.shape[1]) > 1:
        if count % 2:
            unpaired_terms.append(terms[:, -1])
        terms = add(terms[:, : count // 2], terms[:, count // 2 : count // 2 * 2])
    total = terms[:, 0]
    for term in unpaired_terms:
        total = add(total, term)
    return total


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each query's inner product with every row, as bit slices plus a per-query constant.

    ``attributes`` is ``(slices, attributes, words)`` and ``weights`` is ``(queries, attributes)``.
    Negative weights use the attribute's complement, which keeps all sums unsigned and shifts a
    query's scores by a constant. Multiplication uses shift-and-add, most significant bit first.
    """
    columns = np.concatenate(
        [attributes, ~attributes, np.zeros_like(attributes[:, :1])], axis=1
    )
    magnitudes = np.concatenate(
        [np.maximum(weights, 0), np.maximum(-weights, 0)], axis=1
    )
    zero = np.zeros((1, len(weights), attributes.shape[-1]), np.uint64)
    total = zero[:0]
    for bit in reversed(range(max(int(magnitudes.max(initial=0)).bit_length(), 1))):
        shifted = np.concatenate([zero, total])
        total = add(
            shifted,
            _sum_selected_columns(columns, (magnitudes >> bit & 1).astype(bool)),
        )
    max_value = (1 << len(attributes)) - 1
    return total, np.minimum(weights, 0).sum(axis=1) * max_value


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=-1, dtype=np.int64, keepdims=True)


def top_k_rows(
    slices: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` largest eligible rows.

    Slices are scanned from the most significant bit, marking rows as selected, tied at the cutoff
    or eliminated. Rows still tied after the last slice all have the k-th value and fill the
    remaining slots in row order.
    """
    selected, tied = np.zeros_like(eligible), eligible
    for bitmap in slices[::-1]:
        candidates = selected | tied & bitmap
        exceeds_k = _popcount(candidates) > k
        selected = np.where(exceeds_k, selected, candidates)
        tied = tied & np.where(exceeds_k, bitmap, ~bitmap)
    is_tied = to_flags(tied)
    selected_ties = is_tied & (
        np.cumsum(is_tied, axis=-1, dtype=np.int32) <= k - _popcount(selected)
    )
    return np.nonzero(to_flags(selected) | selected_ties)


def values_at(slices: np.ndarray, queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Decode the bit-sliced values at the given query and row indices."""
    bits = (
        slices[:, queries, rows // WORD_BITS] >> (rows % WORD_BITS).astype(np.uint64)
        & 1
    )
    return (
        (bits << np.arange(len(slices), dtype=np.uint64)[:, None])
        .sum(axis=0)
        .astype(np.int64)
    )
