"""Detection of benchmark contamination in training documents using suffix arrays.

Each task splits its documents into shards, builds a suffix array per shard and binary-searches it
for the suffixes of all benchmark items. Finding matches does not shuffle the corpus. The benchmark
is broadcast in blocks of bounded size, with one pass over the corpus per block.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortline.functions.columns import union_all
from cohortline.llm.batches import sliced_udf, expand_runs
from cohortline.llm.frames import (
    document_key,
    fields,
    checkpoint_and_cleanup,
    broadcast_object,
)
from cohortline.llm.suffix_array import SEPARATOR_ID, PROBE_END, SuffixArray
from cohortline.llm.words import split_words

_MATCH_TYPE = pa.struct(
    {
        "doc_start": pa.int64(),
        "length": pa.int64(),
        "item_id": pa.string(),
        "item_start": pa.int64(),
    }
)
_OVERLAP_TYPE = pa.struct({"n_words": pa.int64(), "matches": pa.list_(_MATCH_TYPE)})


@dataclass(frozen=True)
class SearchConfig:
    """Settings for the overlap search.

    A match must span at least ``min_words`` words or a whole item. The byte sizes never affect results.
    """

    min_words: int = 10
    shard_bytes: int = 2 << 20
    block_bytes: int = 16 << 20


class _BenchmarkBlock:
    """Benchmark items encoded as word ids, with the suffixes that are long enough to match."""

    def __init__(self, items: pa.Table, min_words: int):
        words = split_words(items["text"].combine_chunks())
        encoded = words.spellings().dictionary_encode()
        self.item_ids = items["item_id"].combine_chunks()
        self.vocabulary = encoded.dictionary
        self.probes = np.insert(
            encoded.indices.to_numpy() + 1, words.bounds[1:], PROBE_END
        )
        self.firsts = words.bounds[:-1] + np.arange(len(items))
        lengths = np.diff(words.bounds)
        item_indices, suffix_offsets = expand_runs(
            np.maximum(lengths - min_words + 1, lengths > 0)
        )
        self.starts = self.firsts[item_indices] + suffix_offsets
        self.shortest = np.minimum(lengths, min_words)[item_indices]

    def search(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        # A match cannot contain an out-of-vocabulary word, so all such words can be encoded as separators.
        word_ids = pc.add(pc.index_in(words.spellings(), self.vocabulary), 1).fill_null(
            SEPARATOR_ID
        )
        suffix_array = SuffixArray(
            np.insert(word_ids.to_numpy(), words.bounds[1:], SEPARATOR_ID)
        )
        match_chunks = suffix_array.maximal_matches(
            self.probes, self.starts, self.shortest
        )
        raw_matches = np.concatenate([np.empty((0, 3), np.int64), *match_chunks])
        positions, probe_starts, lengths = raw_matches[np.argsort(raw_matches[:, 0])].T

        doc_offsets = words.bounds + np.arange(len(words.bounds))
        doc_indices = np.searchsorted(doc_offsets, positions, "right") - 1
        item_indices = np.searchsorted(self.firsts, probe_starts, "right") - 1
        columns = [
            positions - doc_offsets[doc_indices],
            lengths,
            self.item_ids.take(item_indices),
            probe_starts - self.firsts[item_indices],
        ]
        matches = pa.StructArray.from_arrays(columns, _MATCH_TYPE.names)
        matches_by_doc = pa.ListArray.from_arrays(
            np.searchsorted(positions, doc_offsets), matches
        )
        return pa.StructArray.from_arrays(
            [np.diff(words.bounds), matches_by_doc], _OVERLAP_TYPE.names
        )


def _build_block_search(
    spark: SparkSession, items: pa.Table, config: SearchConfig
) -> Column:
    broadcast_block = broadcast_object(spark, _BenchmarkBlock(items, config.min_words))
    # The cost of searching a shard scales with the block's word count, so larger blocks get larger shards.
    shard_bytes = max(config.shard_bytes, items.nbytes // 2)
    return sliced_udf(
        lambda texts: broadcast_block.value.search(texts), _OVERLAP_TYPE, shard_bytes
    )("text")


def _iter_block_searches(
    benchmark: DataFrame, config: SearchConfig
) -> Iterator[Column]:
    """Yield one column per benchmark block that searches ``text`` for its items. Always yields at least one."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items_df = (
        benchmark.select(item_id.alias("item_id"), "text")
        .filter(F.col("text") != "")
        .distinct()
    )
    total_bytes = items_df.agg(
        F.sum(F.octet_length("text") + F.octet_length("item_id"))
    ).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / config.block_bytes)
    for block_index in range(num_blocks):
        block_df = items_df.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(num_blocks)) == block_index
        )
        yield _build_block_search(benchmark.sparkSession, block_df.toArrow(), config)


def _matches_by_document(docs: DataFrame, searches: list[Column]) -> DataFrame:
    """Collect the matches of all ``searches`` into ``further`` by document ``key``, omitting unmatched documents."""
    results_df = union_all(
        docs.select(document_key().alias("key"), fields(search)) for search in searches
    )
    matched_df = results_df.filter(F.size("matches") > 0)
    return checkpoint_and_cleanup(
        matched_df.groupBy("key").agg(
            F.flatten(F.collect_set("matches")).alias("further")
        )
    )


def _count_covered_words(matches: Column) -> Column:
    def merge_interval(acc: Column, match: Column) -> Column:
        end = F.greatest(acc.end, match.doc_start + match["length"])
        added_words = end - F.greatest(acc.end, match.doc_start)
        return F.struct(end.alias("end"), (acc.words + added_words).alias("words"))

    zero = F.lit(0).cast("long")
    return F.aggregate(
        matches, F.struct(zero.alias("end"), zero.alias("words")), merge_interval
    ).words


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``matches`` and ``n_hit`` for every row of ``docs`` (``doc_id``, ``text``).

    ``matches`` is a sorted array of the maximal word sequences that the document shares with an item
    of ``benchmark`` (``item_id``, ``text``). Each has ``doc_start``, ``length``, ``item_id`` (as a
    string) and ``item_start``, with zero-based offsets and lengths measured in words. ``n_hit`` counts
    the words covered by at least one match.

    Texts are searched in full; null or empty texts have no words and match nothing. Duplicate rows and
    rows with null ids in ``docs`` each produce an output row. Duplicate items count once, and a null
    ``item_id`` becomes the empty string. An empty benchmark gives no matches, and empty ``docs`` gives
    no rows. Other columns are ignored.
    """
    first_search, *other_searches = _iter_block_searches(benchmark, config)
    results_df = docs.select(
        "doc_id", document_key().alias("key"), fields(first_search)
    )
    matches = F.col("matches")
    if other_searches:
        results_df = results_df.join(
            _matches_by_document(docs, other_searches), "key", "left"
        )
        matches = F.coalesce(F.concat(matches, "further"), matches)
    overlaps_df = results_df.select(
        "doc_id", "n_words", F.sort_array(matches).alias("matches")
    )
    return overlaps_df.withColumn("n_hit", _count_covered_words(F.col("matches")))


def longest_matches(overlaps: DataFrame) -> DataFrame:
    """Return each leaked item's longest match across all shards and its location. Ties go to the earliest location."""
    matches_df = overlaps.select("doc_id", F.inline("matches"))
    location_cols = ("doc_id", "doc_start", "item_start")
    longest = F.min_by(
        F.struct("length", *location_cols), F.struct(-F.col("length"), *location_cols)
    )
    return (
        matches_df.groupBy("item_id")
        .agg(longest.alias("longest"))
        .select("item_id", "longest.*")
    )


def remove_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return the rows of ``docs`` for which ``find_overlaps`` finds no match, preserving all columns."""
    first_search, *other_searches = _iter_block_searches(benchmark, config)
    clean_df = docs.filter(F.size(first_search.matches) == 0)
    if not other_searches:
        return clean_df
    matched_df = _matches_by_document(docs, other_searches)
    return clean_df.join(matched_df, document_key() == matched_df.key, "left_anti")
