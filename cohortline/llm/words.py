"""Vectorized word splitting and hashing for a batch of texts.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased, so
the result is independent of locale and Unicode version.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortline.llm.batches import (
    as_bytes,
    sizes_to_offsets,
    pack_buffers,
    unpack_buffers,
    expand_runs,
)

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_SPACE_BYTE = ord(" ")
# Table for bytes.translate that lowercases word bytes and maps all other bytes to spaces.
CASE_FOLD_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE_BYTE for byte in range(256)
).lower()

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Word spans in a case-folded byte buffer.

    Word ``i`` spans ``sizes[i]`` bytes from ``starts[i]``. Text ``t`` contains words ``bounds[t]:bounds[t + 1]``.
    """

    folded: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> pa.Array:
        return pack_buffers(
            self.folded[self.folded != _SPACE_BYTE], sizes_to_offsets(self.sizes)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, computed in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.folded) - 7, "<u8", self.folded, strides=(1,))
        hashes = splitmix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.sizes, 8)]
        )
        long_word_idx = np.flatnonzero(self.sizes > 8)
        extra_chunk_counts = (self.sizes[long_word_idx] - 1) // 8
        run_idx, chunk_idx = expand_runs(extra_chunk_counts)
        word_idx = long_word_idx[run_idx]
        byte_offsets = 8 * (chunk_idx + 1)
        chunks = (
            uint64_view[self.starts[word_idx] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(self.sizes[word_idx] - byte_offsets, 8)]
        )
        hashes[long_word_idx] += np.add.reduceat(
            splitmix64(splitmix64(chunks) + byte_offsets.astype(np.uint64)),
            sizes_to_offsets(extra_chunk_counts)[:-1],
        )
        return hashes


def split_words(texts: pa.Array) -> Words:
    """Split each text into words. A null text has no words."""
    empty, space = pa.array([b"", b" "], pa.large_binary())
    data, offsets = unpack_buffers(
        pc.binary_join_element_wise(as_bytes(texts), empty, space)
    )
    folded = np.frombuffer(
        data.tobytes().translate(CASE_FOLD_TABLE) + b" " * 8, np.uint8
    )
    boundaries = np.flatnonzero(np.diff(folded != _SPACE_BYTE, prepend=False))
    starts = np.ascontiguousarray(boundaries[::2])
    return Words(
        folded, starts, boundaries[1::2] - starts, np.searchsorted(starts, offsets)
    )


def ngram_hashes(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of all word n-grams and the per-text offsets into them.

    A non-empty text with fewer than ``n`` words yields a single n-gram; a text with no words yields none.
    """
    words = split_words(texts)
    word_counts = np.diff(words.bounds)
    padded_hashes = np.insert(words.hashes(), np.repeat(words.bounds[1:], n), 0)
    rolling_hashes = np.zeros(len(padded_hashes), np.uint64)
    for shift in range(n):
        rolling_hashes *= np.uint64(0x9E3779B97F4A7C15)
        rolling_hashes[: len(padded_hashes) - shift] += padded_hashes[shift:]
    ngram_counts = np.maximum(word_counts - n + 1, word_counts > 0)
    is_ngram_start = np.repeat(
        np.tile([True, False], len(ngram_counts)),
        np.column_stack([ngram_counts, word_counts + n - ngram_counts]).ravel(),
    )
    return splitmix64(rolling_hashes[is_ngram_start]), sizes_to_offsets(ngram_counts)
