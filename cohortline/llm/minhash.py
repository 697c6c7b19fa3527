"""Executor-side steps of the Jaccard join: MinHash LSH banding and exact verification of candidate pairs."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from cohortline.llm.batches import sizes_to_offsets
from cohortline.llm.words import splitmix64, ngram_hashes

SKETCH_TYPE = pa.struct(
    {"fingerprint": pa.binary(), "n_grams": pa.int64(), "bands": pa.list_(pa.int64())}
)
COMPARISON_TYPE = pa.struct(
    {
        "anchor": pa.int64(),
        "is_linked": pa.bool_(),
        "is_close": pa.bool_(),
        "slack": pa.int64(),
        "grams": pa.list_(pa.int64()),
    }
)

_MAX_MATRIX_CELLS = 1 << 21


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate matching parameters.

    Two texts are linked if their sets of ``ngram``-word shingles have a Jaccard similarity of at least
    ``threshold``. A pair exactly at the threshold is found with a probability of at least ``recall``,
    using at most ``max_hashes`` hash functions.
    """

    threshold: float = 0.8
    ngram: int = 5
    recall: float = 0.999_999
    max_hashes: int = 192

    def banding(self) -> tuple[int, int]:
        """Return the (bands, rows) that meet the recall with the most rows per band, to minimize false positives."""
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(self.max_hashes, 0, -1):
            for bands in range(1, self.max_hashes // rows + 1):
                if 1 - (1 - self.threshold**rows) ** bands >= self.recall:
                    return bands, rows
        raise ValueError(
            f"a recall of {self.recall} needs more than {self.max_hashes} hashes"
        )

    def ratio(self) -> tuple[int, int]:
        """Return the threshold as (numerator, denominator), so comparisons avoid rounding errors."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def compute_sketches(texts: pa.Array, ngram: int, bands: int, rows: int) -> pa.Array:
    """Return a ``SKETCH_TYPE`` struct per text, with a 128-bit digest of its words and its LSH band hashes.

    The sketch is null for a text with no words.
    """
    grams, offsets = ngram_hashes(texts, ngram)
    has_words = np.diff(offsets) > 0
    starts = offsets[:-1][has_words]
    ends = offsets[1:][has_words]
    grams_u32 = grams.astype(np.uint32)
    # The n-gram hashes are already uniform, so multiplying by an odd number is a sufficient permutation.
    multipliers = splitmix64(np.arange(1, bands * rows + 1, dtype=np.uint64)).astype(
        np.uint32
    ) | np.uint32(1)
    signatures = np.array(
        [
            np.minimum.reduceat(grams_u32 * multiplier, starts)
            for multiplier in multipliers
        ]
    )
    hashes = splitmix64(np.arange(bands, dtype=np.uint64))[:, None]
    for row in signatures.reshape(rows, bands, len(starts)):
        hashes = splitmix64(hashes + row)

    digests = pa.array(
        [xxhash.xxh3_128_digest(grams[start:end]) for start, end in zip(starts, ends)],
        pa.binary(),
    )
    band_hashes = pa.ListArray.from_arrays(
        np.arange(len(starts) + 1) * bands, hashes.T.ravel().view(np.int64)
    )
    sketches = pa.StructArray.from_arrays(
        [digests, ends - starts, band_hashes], SKETCH_TYPE.names
    )
    return sketches.take(pa.array(np.cumsum(has_words) - 1, mask=~has_words))


def _build_ngram_sets(
    texts: pa.Array, ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct n-gram hashes, then the n-gram and text indices of each distinct pair, sorted by n-gram."""
    grams, offsets = ngram_hashes(texts, ngram)
    hashes, gram_idx = np.unique(grams, return_inverse=True)
    pair_keys = np.sort(
        gram_idx * len(texts) + np.repeat(np.arange(len(texts)), np.diff(offsets))
    )
    return hashes, *np.divmod(pair_keys[np.diff(pair_keys, prepend=-1) > 0], len(texts))


def compare_with_anchor(
    node_ids: np.ndarray, texts: pa.Array, config: SimilarityConfig
) -> pa.Array:
    """Compare each text with the first one (the anchor) and return a ``COMPARISON_TYPE`` struct per text.

    The intersection of two texts contains every anchor n-gram that neither is missing, and their union
    is at most the anchor's n-grams plus their extra ones. A text is close if it uses at most half of the
    margin these bounds leave above the threshold, which guarantees that any two close texts are linked.
    ``slack`` is the maximum number of a text's n-grams that a linked text can be missing. ``grams`` lists
    the n-grams unique to the text within ``texts``; the anchor's entry lists all remaining n-grams.
    """
    hashes, gram_idx, text_idx = _build_ngram_sets(texts, config.ngram)
    in_anchor = np.bincount(gram_idx[text_idx == 0], minlength=len(hashes)) > 0
    sizes, overlap = (
        np.bincount(idx, minlength=len(texts))
        for idx in (text_idx, text_idx[in_anchor[gram_idx]])
    )
    missing = sizes[0] - overlap
    extra = sizes - overlap
    numer, denom = config.ratio()
    is_linked = overlap * denom >= (sizes[0] + extra) * numer
    is_close = 2 * (missing * denom + extra * numer) <= sizes[0] * (denom - numer)

    is_unique = np.bincount(gram_idx)[gram_idx] == 1
    owner_idx = np.zeros(len(hashes), np.int64)
    owner_idx[gram_idx[is_unique]] = text_idx[is_unique]
    hashes_by_owner = hashes[np.argsort(owner_idx, kind="stable")].view(np.int64)
    grams = pa.ListArray.from_arrays(
        sizes_to_offsets(np.bincount(owner_idx, minlength=len(texts))), hashes_by_owner
    )
    columns = [
        np.full(len(texts), node_ids[0]),
        is_linked,
        is_close,
        sizes * (denom - numer) // denom,
        grams,
    ]
    return pa.StructArray.from_arrays(columns, COMPARISON_TYPE.names)


class Links(NamedTuple):
    """Verified pairs, as row indices into a tile."""

    left: np.ndarray
    right: np.ndarray
    jaccard: np.ndarray


def _candidate_mask(tile: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs to verify here: cross-group pairs whose first matching band this tile owns."""
    bands = tile["bands"].combine_chunks().flatten().to_numpy().reshape(len(tile), -1)
    owned_bands = tile["owned"].combine_chunks()
    is_owned = np.zeros(bands.shape, bool)
    is_owned[
        owned_bands.value_parent_indices().to_numpy(), owned_bands.flatten().to_numpy()
    ] = True
    matches = bands[left, None] == bands[None, right]
    group = tile["group"].to_numpy()
    return (
        matches.any(axis=2)
        & is_owned[left[:, None], matches.argmax(axis=2)]
        & (group[left, None] != group[right])
    )


def _intersection_sizes(
    texts: pa.Array, ngram: int, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram set size and the left-by-right intersection sizes (not valid for self-pairs)."""
    _, gram_idx, text_idx = _build_ngram_sets(texts, ngram)
    sizes = np.bincount(text_idx, minlength=len(texts))

    is_shared = np.bincount(gram_idx) > 1
    col_idx = (np.cumsum(is_shared) - 1)[gram_idx[is_shared[gram_idx]]]
    text_idx = text_idx[is_shared[gram_idx]]
    n_cols = int(is_shared.sum())
    chunk_width = math.ceil(_MAX_MATRIX_CELLS / len(texts))
    intersections = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, n_cols, chunk_width):
        chunk = slice(*np.searchsorted(col_idx, [start, start + chunk_width]))
        incidence = np.zeros((len(texts), min(chunk_width, n_cols - start)), np.float32)
        incidence[text_idx[chunk], col_idx[chunk] - start] = 1
        intersections += (incidence[left] @ incidence[right].T).astype(np.int64)
    return sizes, intersections


def verify_candidates(tile: pa.Table, config: SimilarityConfig) -> Links:
    """Return the links between a tile's two blocks, or within its single block, verified on full n-gram sets."""
    block, low, high = (tile[name].to_numpy() for name in ("block", "low", "high"))
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    candidates = _candidate_mask(tile, left, right)
    left_idx, right_idx = np.nonzero(
        np.triu(candidates, 1) if low[0] == high[0] else candidates
    )
    if not left_idx.size:
        return Links(left_idx, right_idx, np.empty(0))
    sizes, intersection = _intersection_sizes(
        tile["text"].combine_chunks(), config.ngram, left, right
    )
    intersection = intersection[left_idx, right_idx]
    left_idx = left[left_idx]
    right_idx = right[right_idx]
    union = sizes[left_idx] + sizes[right_idx] - intersection
    numer, denom = config.ratio()
    is_linked = intersection * denom >= union * numer
    return Links(
        left_idx[is_linked],
        right_idx[is_linked],
        intersection[is_linked] / union[is_linked],
    )


def find_local_roots(n_rows: int, links: Links) -> np.ndarray:
    """Return, for each row of a tile, the smallest row index in its connected component."""
    roots = np.arange(n_rows)
    while (roots[links.left] != roots[links.right]).any():
        endpoint_roots = roots[links.left], roots[links.right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
