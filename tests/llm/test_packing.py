import os
import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from cohortline.llm import queries
from cohortline.llm.packing import (
    SourceMixture,
    DeficitRoundRobin,
    assemble_windows,
    pack_documents,
)
from cohortline.llm.tokens import Encoder
from tests.helpers import make_df, collect_sorted
from tests.llm import corpora
from tests.llm.corpora import DOCUMENTS_SCHEMA, generate_text

ENCODER = Encoder()
TOKENIZER = Tokenizer.from_str(ENCODER.definition)
FRAGMENTS = [
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "\x85",
    "a",
    "the",
    "é",
    "'s",
    "'",
    "1",
    ".",
    "<|endoftext|>",
]


def ids_of(text, tokenizer=TOKENIZER):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]


def encode_to_lists(encoder, texts):
    token_ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    return [doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])]


def order_packed_pieces(pieces, window_size):
    """Sort pieces by position, asserting that they are contiguous and never cross a window boundary."""
    pieces = sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset))
    position = 0
    for piece in pieces:
        assert (piece.sequence_id, piece.offset) == divmod(
            position, window_size
        ) and 0 < piece.length <= window_size - piece.offset
        position += piece.length
    return pieces


@settings(deadline=None, max_examples=500)
@example(["\n\n", "0"])
@given(
    st.lists(
        st.none() | st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join),
        min_size=1,
    )
)
def test_pretokenized_encoding_matches_reference_tokenizer(texts):
    assert encode_to_lists(ENCODER, texts) == list(map(ids_of, texts))


def test_tokenizer_backends_agree_on_all_plain_word_characters():
    texts = [
        " {0} a{0}a 1{0}1 .{0}. {0}{0}'s \n{0}\n".format(chr(code_point))
        for code_point in range(0x900)
    ]
    assert ENCODER._ranks and encode_to_lists(ENCODER, texts) == list(
        map(ids_of, texts)
    )


def test_other_tokenizers_fall_back_to_full_text_encoding():
    encoder = Encoder(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = ["Two  Words", " é\nb", ""]
    assert encode_to_lists(encoder, texts) == [
        ids_of(text, Tokenizer.from_str(encoder.definition)) for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.lists(st.integers(1, 30), min_size=1), st.integers(1, 40)),
        min_size=1,
        max_size=4,
    )
)
def test_closed_form_deficit_round_robin_matches_simulation(queues):
    scheduler = DeficitRoundRobin(
        [sum(sizes) for sizes, _ in queues], [weight for _, weight in queues], window=8
    )
    docs = [
        (queue, sum(sizes[:i]), size)
        for queue, (sizes, _) in enumerate(queues)
        for i, size in enumerate(sizes)
    ]
    pending = defaultdict(list)
    deficits = Counter()
    token_stream = []
    for doc_index, (queue, _, size) in enumerate(docs):
        pending[queue] += [(doc_index, token) for token in range(size)]
    while any(pending.values()):
        for queue, tokens in pending.items():
            num_emitted, deficits[queue] = divmod(
                deficits[queue] + Fraction(int(scheduler.quanta[queue]), 1 << 16), 1
            )
            token_stream += tokens[:num_emitted]
            del tokens[:num_emitted]
    pieces = list(zip(*scheduler.cut(*np.array(docs).T)))
    actual = sorted(
        (position + i, (doc, start + i))
        for doc, start, size, position in pieces
        for i in range(size)
    )
    assert actual == list(enumerate(token_stream))
    assert all(position % 8 + length <= 8 for *_, length, position in pieces)


@pytest.mark.parametrize("broadcast_runs", [0, 1_000])
def test_windows_preserve_source_mixture_across_partitions(
    spark, monkeypatch, broadcast_runs
):
    monkeypatch.setattr("cohortline.llm.packing.MAX_BROADCAST_RUNS", broadcast_runs)
    rows = [
        (
            doc_id,
            generate_text(doc_id, 40),
            None,
            ["web", "code", "books", None][doc_id % 4],
        )
        for doc_id in range(120)
    ]
    mixture = SourceMixture({"web": 4, "code": 2})
    shares = {"web": Fraction(4, 7), "code": Fraction(2, 7)}
    pieces = pack_documents(
        make_df(spark, DOCUMENTS_SCHEMA, rows).repartition(5),
        ENCODER,
        mixture,
        window=64,
    ).collect()
    token_counts = defaultdict(Counter)
    for piece in order_packed_pieces(pieces, 64):
        token_counts[piece.source][piece.sequence_id] += piece.length
    num_windows = max(token_counts["web"]) - 1
    for source, share in shares.items():
        errors = np.array(
            [token_counts[source][window] - 64 * share for window in range(num_windows)]
        )
        assert (
            num_windows > 30
            and np.abs(errors).max() <= 2
            and np.abs(errors.cumsum()).max() <= 2
        )


def test_packing_preserves_all_tokens_of_edge_case_rows(spark):
    rows = [
        (doc_id, text, None, [None, "", "a", "b"][doc_id % 4])
        for doc_id, text in enumerate(corpora.EDGE_CASE_TEXTS)
    ]
    rows += [
        (None, "no id", None, "a"),
        (20, "twice", None, "b"),
        (20, "twice", None, "b"),
    ]
    docs_df = corpora.with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    packed_df = pack_documents(
        docs_df, ENCODER, SourceMixture(max_queues=2, exponent=0.5), window=512
    )
    tokens = [
        (piece.doc_id, piece.start + i, token)
        for piece in order_packed_pieces(packed_df.collect(), 512)
        for i, token in enumerate(np.frombuffer(piece.token_ids, "<u4").tolist())
    ]
    assert Counter(tokens) == Counter(
        (row[0], *token) for row in rows for token in enumerate(ids_of(row[1]))
    )
    window_bytes = b"".join(
        token_ids
        for _, _, token_ids in collect_sorted(
            assemble_windows(packed_df, 512, pad_id=7)
        )
    )
    assert np.frombuffer(window_bytes, "<u4").tolist() == [
        token for *_, token in tokens
    ] + [7] * (-len(tokens) % 512)
    assert collect_sorted(pack_documents(docs_df.limit(0), ENCODER)) == []


def test_packing_query_covers_each_token_exactly_once(spark, sample):
    tokens_by_doc = {
        doc_id: np.array(ids_of(text), "<u4")
        for doc_id, text, *_ in corpora.read_sample_rows(sample, "documents")
    }
    packed_counts = Counter()
    for piece in order_packed_pieces(
        queries.packed_pieces(spark, sample).collect(), 2048
    ):
        token_ids = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            packed_counts[piece.doc_id],
            len(token_ids),
        )
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.start : piece.start + piece.length].tobytes()
        )
        packed_counts[piece.doc_id] += piece.length
    assert packed_counts == {
        doc_id: len(token_ids) for doc_id, token_ids in tokens_by_doc.items()
    }
