"""Language identification with error-correcting output codes.

Each language has a codeword of +1 and -1 values. Each bit splits the languages into two sets and is
predicted by a binary classifier over hashed byte n-grams, using naive Bayes weights calibrated by
logistic regression. Loss-weighted decoding (Escalera, Pujol and Radeva, 2010) then selects the codeword
with the lowest logistic loss, weighting each bit by its training accuracy for that language.
"""

import math
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortline.functions.columns import literal
from cohortline.llm.batches import (
    SLICE_BYTES,
    as_bytes,
    sizes_to_offsets,
    byte_sizes,
    sliced_udf,
    iter_slices,
)
from cohortline.llm.frames import fields, checkpoint_and_cleanup, broadcast_object
from cohortline.llm.words import CASE_FOLD_TABLE

UNDETERMINED = "und"
MAX_TRAINING_EXAMPLES = 8_000
MIN_MARGIN = 0.1

_NGRAM_ORDERS = (2, 3, 4)
_HASH_BITS = 17
_NUM_SLOTS = 1 << _HASH_BITS
_LETTER_FOLD_TABLE = CASE_FOLD_TABLE.translate(
    bytes.maketrans(b"0123456789", b" " * 10)
)
# Smoothing term added to every text's byte length, which shrinks the margins of very short texts.
_NEUTRAL_BYTES = 8
_UNSEEN_NGRAM_PROB = 1e-6

_PREDICTION_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "runner_up": pa.string(),
        "ambiguous": pa.bool_(),
    }
)


def build_codewords(num_languages: int) -> np.ndarray:
    """Build one +1/-1 codeword per language: exhaustive for up to six languages, else the best of several random codes."""
    if num_languages <= 6:
        splits = np.arange(1, 2 ** max(num_languages - 1, 0))
        return 2 * ((splits >> np.arange(num_languages)[:, None]) & 1) - 1
    rng = np.random.default_rng(0)
    balanced_splits = np.repeat(
        np.resize([1, -1], (num_languages, 1)),
        math.ceil(10 * math.log2(num_languages)),
        axis=1,
    )
    candidates = (rng.permuted(balanced_splits, axis=0) for _ in range(50))
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_languages, 1)].max(),
    )


def _ngram_slots(texts: pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hash slot at every byte of the normalized texts for each n-gram order, and the text offsets."""
    normalized = [
        b" %b   " % b" ".join(text.translate(_LETTER_FOLD_TABLE).split())
        for text in as_bytes(texts).to_pylist()
    ]
    fourgrams_by_text = [
        np.ndarray(len(text) - 3, "<u4", text, strides=(1,)) for text in normalized
    ]
    all_fourgrams = np.concatenate(fourgrams_by_text)
    ngrams_by_order = (
        all_fourgrams & np.uint32((1 << 8 * order) - 1) for order in _NGRAM_ORDERS
    )
    slots_by_order = [
        ((ngrams * np.uint32(0x9E3779B1)) >> np.uint32(32 - _HASH_BITS)).astype(np.intp)
        for ngrams in ngrams_by_order
    ]
    return slots_by_order, sizes_to_offsets(
        np.array([len(fourgrams) for fourgrams in fourgrams_by_text])
    )


def _mean_ngram_weights(texts: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Return the mean n-gram weight for each text and bit."""
    slots_by_order, offsets = _ngram_slots(texts)
    totals = np.zeros((len(texts), len(weights)))
    for bit, slot_weights in enumerate(weights):
        for slots in slots_by_order:
            totals[:, bit] += np.add.reduceat(slot_weights.take(slots), offsets[:-1])
    return totals / (np.diff(offsets) + _NEUTRAL_BYTES)[:, None]


def _calibrate(scores: np.ndarray, signs: np.ndarray) -> np.ndarray:
    """Fit a ridge logistic regression of one bit on its scores by Newton's method. Return the slope and intercept."""
    design = np.column_stack([scores, np.ones(len(scores))]) * signs[:, None]
    coefficients = np.zeros(2)
    for _ in range(50):
        error_probs = np.exp(-np.logaddexp(0, design @ coefficients))
        coefficients += np.linalg.solve(
            (design.T * error_probs * (1 - error_probs)) @ design + np.eye(2),
            design.T @ error_probs - coefficients,
        )
    return coefficients


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier.

    ``code`` (codewords) and ``trust`` (decoding weights) have one row per language; ``weights`` and
    ``calibration`` have one row per bit.
    """

    languages: Sequence[str]
    code: np.ndarray
    weights: np.ndarray
    calibration: np.ndarray
    trust: np.ndarray

    def decode(self, margins: np.ndarray) -> np.ndarray:
        """Convert each row of bit margins to language probabilities, as a softmax of the negated weighted losses."""
        losses = np.logaddexp(0, -margins) @ (self.trust * (self.code > 0)).T
        losses += np.logaddexp(0, margins) @ (self.trust * (self.code < 0)).T
        odds = np.exp(losses.min(axis=1, keepdims=True) - losses)
        return odds / odds.sum(axis=1, keepdims=True)

    def guess(self, texts: pa.Array, min_margin: float) -> pa.Array:
        undetermined = pa.scalar((UNDETERMINED, 0.0, None, False), _PREDICTION_TYPE)
        if not self.languages:
            return pa.repeat(undetermined, len(texts))
        slope, intercept = self.calibration.T
        # Pad with a zero-probability column so that a single-language model still has a runner-up.
        probs = np.pad(
            self.decode(_mean_ngram_weights(texts, self.weights) * slope + intercept),
            [(0, 0), (0, 1)],
        )
        top_indices = np.argsort(-probs, axis=1, kind="stable")[:, :2]
        best_prob, runner_up_prob = np.take_along_axis(probs, top_indices, axis=1).T
        labels = pa.array([*self.languages, None], pa.string())
        columns = [
            labels.take(top_indices[:, 0]),
            best_prob,
            labels.take(top_indices[:, 1]),
            best_prob - runner_up_prob < min_margin,
        ]
        return pc.if_else(
            texts.is_null(),
            undetermined,
            pa.StructArray.from_arrays(columns, _PREDICTION_TYPE.names),
        )


def _has_letter() -> Column:
    return F.col("text").rlike(r"\p{L}")


def _sample_examples(labelled_df: DataFrame, max_examples: int) -> DataFrame:
    """Sample distinct texts with an equal quota per language. Sampling by hash makes it independent of partitioning."""
    valid_df = labelled_df.select(F.col("lang").cast("string"), "text").filter(
        F.col("lang").isNotNull()
    )
    counts_by_lang = dict(valid_df.groupBy("lang").count().collect())
    quota = max(1, max_examples // max(1, len(counts_by_lang)))
    sample_fraction = literal(
        {lang: 2 * quota / count for lang, count in counts_by_lang.items()},
        "map<string,double>",
    )[F.col("lang")]
    uniform_hash = F.xxhash64("text") / 2.0**64 + 0.5
    sampled_df = valid_df.filter(
        (uniform_hash < sample_fraction) & _has_letter()
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(uniform_hash, "text")
    )
    return checkpoint_and_cleanup(
        sampled_df.withColumn("place", row_number)
        .filter(F.col("place") <= quota)
        .drop("place")
    )


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            counts = np.zeros(_NUM_SLOTS, np.int64)
            for row_slice in iter_slices(byte_sizes(texts), SLICE_BYTES):
                for slots in _ngram_slots(texts[row_slice])[0]:
                    counts += np.bincount(slots, minlength=_NUM_SLOTS)
            used_slots = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(lang, len(used_slots)),
                    "slot": used_slots,
                    "n": counts[used_slots],
                }
            )


def _slot_log_probs(examples_df: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return the sorted languages and, for each, the log probability of every n-gram hash slot."""
    partial_counts_df = examples_df.mapInArrow(
        _count_slots, "lang string, slot long, n long"
    )
    slot_counts = (
        partial_counts_df.groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    )
    languages = sorted(slot_counts["lang"].unique().to_pylist())
    counts = np.zeros((len(languages), _NUM_SLOTS), np.float32)
    counts[
        _encode_labels(slot_counts["lang"], languages), slot_counts["slot"].to_numpy()
    ] = slot_counts["n"].to_numpy()
    return languages, np.log(
        counts / counts.sum(axis=1, keepdims=True) + _UNSEEN_NGRAM_PROB
    )


def _encode_labels(labels: pa.ChunkedArray, languages: Sequence[str]) -> np.ndarray:
    return pc.index_in(labels, pa.array(languages, labels.type)).to_numpy()


def train(
    labelled_df: DataFrame, max_examples: int = MAX_TRAINING_EXAMPLES
) -> LanguageModel:
    """Fit a model on at most ``max_examples`` full texts from ``labelled_df`` (``text``, ``lang``).

    The limit is split evenly across languages. Duplicate texts count once, and rows with no label or
    no letters are ignored. If no usable rows remain, the model has no languages.
    """
    examples_df = _sample_examples(labelled_df, max_examples)
    languages, log_probs = _slot_log_probs(examples_df)
    code = build_codewords(len(languages))
    # An n-gram's likelihood on each side of a split is its maximum over the languages on that side.
    log_ratios = [
        log_probs[signs > 0].max(axis=0) - log_probs[signs < 0].max(axis=0)
        for signs in code.T
    ]
    weights = np.array(log_ratios, np.float32).reshape(-1, _NUM_SLOTS)

    score_udf = sliced_udf(
        lambda texts: pa.array(list(_mean_ngram_weights(texts, weights))),
        pa.list_(pa.float64()),
    )
    scored = examples_df.select(
        "lang", score_udf("text").alias("evidence"), F.xxhash64("text").alias("lot")
    ).toArrow()
    scored = scored.sort_by([("lang", "ascending"), ("lot", "ascending")])
    labels = _encode_labels(scored["lang"], languages)
    scores = (
        scored["evidence"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(len(labels), len(weights))
    )
    calibration = np.array(
        [_calibrate(*bit_data) for bit_data in zip(scores.T, code[labels].T)]
    ).reshape(-1, 2)

    correct_counts = np.ones(code.shape)
    np.add.at(
        correct_counts,
        labels,
        (scores * calibration[:, 0] + calibration[:, 1]) * code[labels] > 0,
    )
    decoding_weights = (
        correct_counts * len(weights) / correct_counts.sum(axis=1, keepdims=True)
    )
    return LanguageModel(languages, code, weights, calibration, decoding_weights)


def _predict_language(
    spark: SparkSession, model: LanguageModel, min_margin: float
) -> Column:
    broadcast_model = broadcast_object(spark, model)
    return sliced_udf(
        lambda texts: broadcast_model.value.guess(texts, min_margin), _PREDICTION_TYPE
    )(F.when(_has_letter(), F.col("text")))


def identify_languages(
    docs: DataFrame, model: LanguageModel, min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score``, ``runner_up`` and ``ambiguous`` for every row of ``docs``.

    Predictions depend only on the full ``text``. ``score`` is the probability of the nearest codeword,
    and a text is ``ambiguous`` if its score exceeds the runner-up's by less than ``min_margin``. Ties
    are broken alphabetically by language. Texts that are null or have no letters get ``und`` with score
    0, as do all texts if the model has no languages. Duplicate rows and rows with null ids each produce
    an output row, other columns are ignored, and empty input gives an empty result.
    """
    return docs.select(
        "doc_id", fields(_predict_language(docs.sparkSession, model, min_margin))
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    min_margin: float = MIN_MARGIN,
) -> DataFrame:
    """Keep rows unambiguously classified as one of ``languages`` (default: any known language), with all columns."""
    allowed_languages = sorted(
        set(model.languages if languages is None else languages) - {UNDETERMINED}
    )
    prediction = _predict_language(docs.sparkSession, model, min_margin)
    return docs.filter(
        prediction.lang_pred.isin(allowed_languages) & ~prediction.ambiguous
    )
