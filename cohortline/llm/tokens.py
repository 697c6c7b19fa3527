"""Token ids of whole texts, with each distinct word of a batch tokenized only once."""

import json
import os
import re
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from cohortline.llm.batches import (
    sizes_to_offsets,
    byte_sizes,
    pack_buffers,
    iter_slices,
    unpack_buffers,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# How byte-level BPE splits a text before merging, and the character that spells each byte in its vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_NON_PRINTABLE_BYTES = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_CHAR_TO_BYTE = {
    chr(
        256 + _NON_PRINTABLE_BYTES.index(byte) if byte in _NON_PRINTABLE_BYTES else byte
    ): byte
    for byte in range(256)
}

# In UTF-8, every white-space character beyond ASCII starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [0xC2, 0xE1, 0xE2, 0xE3]
# From this lead byte on, libraries built on different Unicode versions disagree about what is a letter.
_MIN_AMBIGUOUS_LEAD_BYTE = 0xE0
_MAX_PLAIN_WORD_BYTES = 64
_BYTES_PER_CALL = 256 << 10


class Encoder:
    """Gives the ids of a ``tokenizers`` file without special tokens, followed by ``end_id``.

    Byte-level BPE never merges across the last white space before a word, so texts are cut there.
    Plain words go to ``tiktoken``, which applies the file's own merges three times as fast, and all
    others to ``tokenizers``. Any other kind of tokenizer gets each text in one piece. The file, by
    default the 50k byte-level one in ``TOKENIZER_DIR``, is read only where the job starts.
    """

    def __init__(self, path: str | None = None, end_id: int = 1):
        self.definition = Path(
            path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        ).read_text("utf-8")
        self.end_id = end_id
        largest_id = max(
            end_id, *Tokenizer.from_str(self.definition).get_vocab().values()
        )
        self.id_type = np.dtype("<u2" if largest_id < 1 << 16 else "<u4")
        settings = json.loads(self.definition)
        self._ranks = _extract_merge_ranks(settings)
        self._token_bytes = np.zeros(largest_id + 1, np.int32)
        self._token_bytes[list(self._ranks.values())] = list(map(len, self._ranks))
        self._opens_word = (np.arange(256) > ord(" ")) & bool(self._ranks)
        self._fits_plain_word = np.arange(256) < _MIN_AMBIGUOUS_LEAD_BYTE
        special_leads = [
            token["content"].encode()[0] for token in settings["added_tokens"]
        ]
        self._opens_word[_WHITESPACE_LEAD_BYTES + special_leads] = (
            self._fits_plain_word[special_leads]
        ) = False

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # A task has one core; the library's own thread pool would only spin beside it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _merger(self) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=self._ranks,
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and each text's bounds in them. Null is the empty text."""
        data, text_bounds = unpack_buffers(texts)
        is_cut = self._cuts(data, text_bounds)
        is_cut[text_bounds] = True
        cuts = np.flatnonzero(is_cut)
        words = pack_buffers(data, cuts).dictionary_encode()
        ids, word_bounds = unpack_buffers(
            self._ids_of(words.dictionary).take(words.indices)
        )
        bounds = (
            word_bounds[np.searchsorted(cuts, text_bounds)] // self.id_type.itemsize
        )
        return np.insert(
            ids.view(self.id_type), bounds[1:], self.end_id
        ), sizes_to_offsets(np.diff(bounds) + 1)

    def _cuts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """For each place in ``data`` and its end, whether it holds the last blank before a word of the same value."""
        blanks = np.flatnonzero((data[:-1] == ord(" ")) | (data[:-1] == ord("\n")))
        is_cut = np.zeros(len(data) + 1, bool)
        is_cut[blanks] = self._opens_word[data[blanks + 1]]
        is_cut[bounds - 1] = False
        return is_cut

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """The packed ids of each word."""
        data, bounds = unpack_buffers(words)
        is_plain = np.logical_and.reduceat(self._fits_plain_word[data], bounds[:-1])
        is_plain &= self._cuts(data, bounds)[bounds[:-1]] & (
            np.diff(bounds) <= _MAX_PLAIN_WORD_BYTES
        )
        others = words.filter(~is_plain)
        ids = [
            self._one_by_one(others[part])
            for part in iter_slices(byte_sizes(others), _BYTES_PER_CALL)
        ]
        if is_plain.any():
            ids.append(self._together(words.filter(is_plain)))
        return pa.concat_arrays([words[:0], *ids]).take(
            np.argsort(np.argsort(is_plain, kind="stable"), kind="stable")
        )

    def _one_by_one(self, words: pa.Array) -> pa.Array:
        texts = words.cast(pa.large_string()).to_pylist()
        lists = [
            encoding.ids
            for encoding in self._tokenizer.encode_batch_fast(
                texts, add_special_tokens=False
            )
        ]
        nested = pa.array(lists, pa.list_(pa.from_numpy_dtype(self.id_type)))
        return pack_buffers(nested.values.to_numpy(), nested.offsets.to_numpy())

    def _together(self, words: pa.Array) -> pa.Array:
        """Words that begin with a cut, tokenized as one text and told apart by the bytes that each token spells."""
        joined, bounds = unpack_buffers(words)
        ids = self._merger.encode_to_numpy(
            joined.tobytes().decode(), disallowed_special=()
        )
        return pack_buffers(
            ids.astype(self.id_type),
            np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), bounds),
        )


def _extract_merge_ranks(settings: dict) -> dict[bytes, int]:
    """The id of each token's bytes if this is plain byte-level BPE whose ids follow its merges, else nothing."""
    model = settings["model"]
    splitter = settings["pre_tokenizer"] or {}
    added = settings["added_tokens"]
    is_plain = (
        "merges" in model
        and splitter.get("type") == "ByteLevel"
        and splitter.get("use_regex", True)
        and not (splitter["add_prefix_space"] or settings["normalizer"])
        and not any(
            map(
                model.get,
                ("dropout", "continuing_subword_prefix", "end_of_word_suffix"),
            )
        )
        and model["vocab"].keys() >= _CHAR_TO_BYTE.keys()
        and all(
            re.fullmatch("[!-~]+", token["content"])
            and not token["lstrip"] | token["rstrip"]
            for token in added
        )
    )
    if not is_plain:
        return {}
    merged = ["".join(merge).replace(" ", "") for merge in model["merges"]]
    if merged != sorted(merged, key=model["vocab"].get):
        return {}
    return {
        bytes(map(_CHAR_TO_BYTE.get, token)): model["vocab"][token]
        for token in [*_CHAR_TO_BYTE, *merged]
    }
