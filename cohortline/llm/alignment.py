"""Longest common subsequence (LCS) in linear space (Hirschberg, 1975)."""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np


def _lcs_lengths(left: list[int], right: list[int]) -> np.ndarray:
    """Return the LCS length of ``left`` and each prefix of ``right``."""
    values = np.array(right)
    lengths = np.zeros(len(right) + 1, np.int32)
    for value in left:
        np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (values == value)), out=lengths[1:]
        )
    return lengths


def _align(left: list[int], indices: list[int], right: list[int]) -> Iterator[int]:
    common_values = set(left).intersection(right)
    indices = [index for index, value in zip(indices, left) if value in common_values]
    left, right = (
        [value for value in seq if value in common_values] for seq in (left, right)
    )
    # Pages with the same template mostly match once their unique lines are removed, so recursion usually ends here.
    prefix_len = len(commonprefix([left, right]))
    suffix_len = len(commonprefix([left[prefix_len:][::-1], right[prefix_len:][::-1]]))
    yield from indices[:prefix_len] + indices[len(indices) - suffix_len :]
    left, indices, right = (
        seq[prefix_len : len(seq) - suffix_len] for seq in (left, indices, right)
    )
    if len(left) == 1 and left[0] in right:
        yield indices[0]
    elif len(left) > 1 and right:
        mid = len(left) // 2
        split = int(
            np.argmax(
                _lcs_lengths(left[:mid], right)
                + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
            )
        )
        yield from _align(left[:mid], indices[:mid], right[:split])
        yield from _align(left[mid:], indices[mid:], right[split:])


def lcs_indices(left: Sequence[int], right: Sequence[int]) -> set[int]:
    """Return the indices in ``left`` of one longest common subsequence with ``right``."""
    return set(_align(list(left), list(range(len(left))), list(right)))
