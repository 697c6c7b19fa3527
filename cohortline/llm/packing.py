"""Pack documents into training windows with a configurable mixture of sources.

Each source has a queue of tokens. Deficit round-robin visits the queues in turn: a queue gains its
share of one window as credit, emits as many whole tokens as its credit allows, and carries the rest
over to the next round. The output forms one token stream, which is split into windows without padding.

Because documents can be split anywhere, the credit spent after any number of rounds has a closed form.
Each partition can therefore compute the exact deficits left by earlier partitions without waiting
for them, and a source of any size is packed in parallel without repartitioning its rows.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import literal
from cohortline.llm.batches import (
    SLICE_BYTES,
    sizes_to_offsets,
    pack_buffers,
    iter_sliced_batches,
    unpack_buffers,
    expand_runs,
)
from cohortline.llm.frames import (
    checkpoint_and_cleanup,
    broadcast_object,
    materialize_parquet,
)
from cohortline.llm.tokens import Encoder

WINDOW_TOKENS = 2048

# Row limit for broadcasting run offsets. There is one row of three numbers per source and input partition.
MAX_BROADCAST_RUNS = 1_000_000

_CREDIT_PER_TOKEN = 1 << 16
# Larger slices have a smaller proportion of distinct words to tokenize.
_TEXT_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class SourceMixture:
    """The target share of each window for each source, until the source runs out of tokens.

    If ``weights`` is set, each named source gets a queue with that relative weight, and all other
    sources share a queue with ``other_weight``. Otherwise, the ``max_queues`` largest sources get their
    own queues, the rest share one, and a queue's weight is its token count raised to ``exponent``:
    1 matches the corpus distribution in every window, and 0 weights all queues equally.
    """

    weights: Mapping[str, float] | None = None
    other_weight: float = 1.0
    exponent: float = 1.0
    max_queues: int = 128

    def __post_init__(self):
        if min([self.other_weight, *(self.weights or {}).values()]) <= 0:
            raise ValueError(
                "weights must be positive; filter out the sources that are not to be packed"
            )


class DeficitRoundRobin:
    """Closed-form deficit round-robin over queues of known length. Any round can be computed independently."""

    def __init__(
        self, token_counts: Sequence[int], weights: Sequence[float], window: int
    ):
        self.window = window
        self.tokens = np.array(token_counts, np.int64)
        active_weights = np.where(self.tokens > 0, weights, 0.0)
        shares = active_weights / (active_weights.sum() or 1.0)
        self.quanta = np.maximum(
            np.round(shares * window * _CREDIT_PER_TOKEN), 1
        ).astype(np.int64)

    def round_of(self, queue: np.ndarray, token_idx: np.ndarray) -> np.ndarray:
        """Return the zero-based round in which a queue emits the token at ``token_idx``."""
        return ((token_idx + 1) * _CREDIT_PER_TOKEN - 1) // self.quanta[queue]

    def sent(self, queue: np.ndarray, rounds: np.ndarray) -> np.ndarray:
        """Return the number of tokens a queue has emitted after ``rounds`` rounds. Unspent credit is its deficit."""
        rounds = np.minimum(rounds, self.round_of(queue, self.tokens[queue]) + 1)
        return np.minimum(
            rounds * self.quanta[queue] // _CREDIT_PER_TOKEN, self.tokens[queue]
        )

    def cut(
        self, queues: np.ndarray, offsets: np.ndarray, sizes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Split documents into pieces, given their ``offsets`` within their queues.

        Returns (document index, start within the document, length, position in the token stream).
        """
        first_rounds = self.round_of(queues, offsets)
        doc_idx, turn = expand_runs(
            np.minimum(
                self.round_of(queues, offsets + sizes - 1) - first_rounds + 1, sizes
            )
        )
        queue = queues[doc_idx]
        # A queue that gains less than one token of credit per round skips some rounds.
        rounds = np.maximum(
            first_rounds[doc_idx] + turn, self.round_of(queue, offsets[doc_idx] + turn)
        )
        token_idx = np.maximum(self.sent(queue, rounds), offsets[doc_idx])
        length = (
            np.minimum(self.sent(queue, rounds + 1), (offsets + sizes)[doc_idx])
            - token_idx
        )
        pos = token_idx - self.sent(queue, rounds)
        for other_queue in range(len(self.tokens)):
            pos += self.sent(other_queue, rounds + (other_queue < queue))

        breaks = np.flatnonzero((turn == 0) | (pos != np.roll(pos + length, 1)))
        doc_idx = doc_idx[breaks]
        token_idx = token_idx[breaks]
        pos = pos[breaks]
        length = np.add.reduceat(length, breaks)
        span_idx, window_step = expand_runs(
            (pos + length - 1) // self.window - pos // self.window + 1
        )
        window_start = (pos[span_idx] // self.window + window_step) * self.window
        start = np.maximum(pos[span_idx], window_start)
        end = np.minimum((pos + length)[span_idx], window_start + self.window)
        return (
            doc_idx[span_idx],
            (token_idx - offsets[doc_idx] - pos)[span_idx] + start,
            end - start,
            start,
        )


def _tokenize_documents(docs: DataFrame, encoder: Encoder) -> DataFrame:
    """Tokenize each document into ``ids``. ``before`` is its token offset within its source and input partition."""
    broadcast_encoder = broadcast_object(docs.sparkSession, encoder)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = Counter()
        for batch in iter_sliced_batches(batches, "text", _TEXT_SLICE_BYTES):
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            source_offsets = []
            for source, size in zip(
                batch["source"].to_pylist(), np.diff(offsets).tolist()
            ):
                source_offsets.append(running_totals[source])
                running_totals[source] += size
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "source": batch["source"],
                    "part": np.full(len(batch), TaskContext.get().partitionId()),
                    "before": source_offsets,
                    "doc_tokens": np.diff(offsets),
                    "ids": pack_buffers(ids, offsets).cast(pa.binary()),
                }
            )

    input_df = docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), "text"
    )
    schema = "doc_id long, source string, part long, before long, doc_tokens long, ids binary"
    return materialize_parquet(
        input_df.mapInArrow(tokenize_partition, schema), "tokens"
    )


def _build_queues(
    runs: DataFrame, mixture: SourceMixture, window: int
) -> tuple[Column, DeficitRoundRobin]:
    """Return a column that maps ``source`` to its queue index, and the scheduler. The shared queue is last."""
    if mixture.weights is None:
        sizes = (
            runs.filter(F.col("source").isNotNull())
            .groupBy("source")
            .agg(F.sum("tokens").alias("tokens"))
        )
        sources = sorted(
            row.source
            for row in sizes.orderBy(F.desc("tokens"), "source").take(
                mixture.max_queues
            )
        )
    else:
        sources = sorted(mixture.weights)
    queue_by_source = literal(
        {source: idx for idx, source in enumerate(sources)}, "map<string,int>"
    )
    queue = F.coalesce(
        F.try_element_at(queue_by_source, F.col("source")), F.lit(len(sources))
    )
    totals = dict(runs.groupBy(queue.alias("queue")).sum("tokens").collect())
    token_counts = [totals.get(idx, 0) for idx in range(len(sources) + 1)]
    if mixture.weights is None:
        weights = [max(size, 1) ** mixture.exponent for size in token_counts]
    else:
        weights = [
            *(mixture.weights[source] for source in sources),
            mixture.other_weight,
        ]
    return queue, DeficitRoundRobin(token_counts, weights, window)


def _run_offsets(runs: DataFrame) -> DataFrame:
    """Compute the start offset of each run (one source in one input partition) within its queue.

    Each window function covers at most one row per input partition, or one per source in a partition.
    """

    def sum_preceding_tokens(order_col: str, *partition_cols: str) -> Column:
        return F.sum("tokens").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - F.col("tokens")

    part_totals = runs.groupBy("queue", "part").agg(F.sum("tokens").alias("tokens"))
    part_starts = part_totals.select(
        "queue", "part", sum_preceding_tokens("part", "queue").alias("part_start")
    )
    start = F.col("part_start") + sum_preceding_tokens("source", "queue", "part")
    return checkpoint_and_cleanup(
        runs.join(part_starts, ["queue", "part"]).select(
            _run_key(), "queue", start.alias("run_start")
        )
    )


def _run_key() -> Column:
    return F.struct("part", F.xxhash64("source").alias("source_hash")).alias("run")


def pack_documents(
    docs: DataFrame,
    encoder: Encoder | None = None,
    mixture: SourceMixture = SourceMixture(),
    window: int = WINDOW_TOKENS,
) -> DataFrame:
    """Split ``docs`` (``doc_id``, ``source``, ``text``) into pieces and assign each a position in a window.

    Each piece has ``doc_id``, ``source``, its ``start`` and ``length`` within a document of ``doc_tokens``
    tokens, the ``sequence_id`` of its window and its ``offset`` there, and ``token_ids`` as little-endian
    unsigned 32-bit integers. Windows are numbered from 0 and all but the last are full. Each queue
    preserves input order; once it is exhausted, the others fill the windows in proportion to their weights.

    A null or empty text produces only the end-of-text token, and a long text spans as many windows as
    needed. Null sources go to the shared queue, and ties in source size are broken by name. Duplicate rows
    and null ids are all packed, extra columns are ignored, and empty input returns no pieces.
    """
    encoder = encoder or Encoder()
    id_type = encoder.id_type
    tokenized = _tokenize_documents(docs, encoder)
    runs = checkpoint_and_cleanup(
        tokenized.groupBy("source", "part").agg(F.sum("doc_tokens").alias("tokens"))
    )
    queue, scheduler = _build_queues(runs, mixture, window)
    run_starts = _run_offsets(runs.withColumn("queue", queue))
    if run_starts.count() <= MAX_BROADCAST_RUNS:
        run_starts = F.broadcast(run_starts)
    queue_offset = (F.col("run_start") + F.col("before")).alias("first")
    joined = tokenized.select("*", _run_key()).join(run_starts, "run")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_sliced_batches(batches, "ids", SLICE_BYTES):
            queue_spans = (
                batch[name].to_numpy() for name in ("queue", "first", "doc_tokens")
            )
            doc_idx, start, length, stream_pos = scheduler.cut(*queue_spans)
            ids = unpack_buffers(batch["ids"])[0].view(id_type).astype("<u4")
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "source": batch["source"].take(doc_idx),
                    "start": start,
                    "length": length,
                    "doc_tokens": batch["doc_tokens"].take(doc_idx),
                    "sequence_id": stream_pos // window,
                    "offset": stream_pos % window,
                    "token_ids": pack_buffers(ids, sizes_to_offsets(length)).cast(
                        pa.binary()
                    ),
                }
            )

    return joined.select(
        "doc_id", "source", "queue", queue_offset, "doc_tokens", "ids"
    ).mapInArrow(
        split_documents,
        "doc_id long, source string, start long, length long, doc_tokens long,"
        " sequence_id long, offset long, token_ids binary",
    )


def assemble_windows(
    pieces: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return ``sequence_id``, ``n_tokens`` and ``token_ids`` for each window, padded to the full window length."""
    ordered_ids = F.sort_array(
        F.collect_list(F.struct("offset", "token_ids"))
    ).token_ids
    concatenated = F.aggregate(
        ordered_ids, F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    padded = F.rpad(concatenated, 4 * window, F.lit(pad_id.to_bytes(4, "little")))
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), padded.alias("token_ids")
    )
