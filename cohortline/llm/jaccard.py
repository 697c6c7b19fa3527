"""Self-join on word n-gram Jaccard similarity, using MinHash LSH banding.

1. Documents with the same words are collapsed into one node, so exact duplicates add no further cost.
2. Band hashes are shuffled. Each bucket of two or more nodes is keyed by its minimum node, the
   leader. Similar texts share many buckets but few leaders, so a text is shuffled once per leader
   rather than once per band. A bitmap of bounded size filters out most other texts before the shuffle.
3. Each leader's nodes are split into tiles of bounded size (see ``buckets``). One task verifies a
   tile's candidates against their full n-gram sets. A pair is assigned to the bucket of its first
   matching band, so it is verified at most once. Buckets are never capped or sampled.
4. For clustering, each tile returns link counts and a spanning forest instead of its pairs.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortline.llm.batches import sliced_udf
from cohortline.llm.buckets import MAX_BLOCK_TEXTS, LshBuckets
from cohortline.llm.components import connected_components
from cohortline.llm.frames import (
    document_key,
    fields,
    checkpoint_and_cleanup,
    unused_column_name,
)
from cohortline.llm.minhash import (
    SKETCH_TYPE,
    SimilarityConfig,
    find_local_roots,
    compute_sketches,
    verify_candidates,
)
from cohortline.operators.skew import prefilter_by_keys


def _resolve_roots(forests_df: DataFrame) -> DataFrame:
    roots_df = connected_components(forests_df.select("node", "root"))
    return roots_df.select("node.node", F.col("root.doc_id").alias("root_id"))


class JaccardJoin:
    """Similarity self-join over ``docs`` (``doc_id``, ``text``). Shared intermediate results are computed once.

    Texts are compared in full by their lower-cased words, and are linked if their similarity is at or
    above the threshold. A text shorter than one n-gram is treated as a single n-gram. A text without
    words (null, empty or only punctuation) has no links. Repeated rows count as exact duplicates. Rows
    that share an id are distinguished by their texts, and null ids sort last. Other columns are
    ignored, and empty input gives empty results.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_texts: int = MAX_BLOCK_TEXTS,
    ):
        self._docs = docs
        self._id_type = docs.schema["doc_id"].dataType.simpleString()
        self._similarity = similarity
        self._block_texts = block_texts

    @cached_property
    def _sketches(self) -> DataFrame:
        sketch_params = (self._similarity.ngram, *self._similarity.banding())
        sketch = sliced_udf(
            lambda texts: compute_sketches(texts, *sketch_params), SKETCH_TYPE
        )("text")
        return checkpoint_and_cleanup(
            self._docs.select(document_key().alias("key"), fields(sketch))
        )

    @cached_property
    def _nodes(self) -> DataFrame:
        """One row per distinct word sequence, with its first document's key and a node id assigned in key order."""
        sort_key = F.struct(F.col("key.doc_id").isNull(), "key")
        non_empty_df = self._sketches.filter(F.col("fingerprint").isNotNull())
        first_doc = F.min_by(F.struct("key", "n_grams", "bands"), sort_key).alias(
            "first"
        )
        distinct_df = non_empty_df.groupBy("fingerprint").agg(
            first_doc, F.count("*").alias("copies")
        )
        sorted_df = distinct_df.select("fingerprint", "copies", "first.*").orderBy(
            sort_key
        )
        return checkpoint_and_cleanup(
            sorted_df.withColumn("node", F.monotonically_increasing_id())
        )

    @cached_property
    def _buckets(self) -> LshBuckets:
        bands_df = self._nodes.select(
            "node", F.posexplode("bands").alias("band", "bucket")
        )
        buckets_df = bands_df.groupBy("bucket").agg(
            F.min("node").alias("leader"), F.count("*").alias("nodes")
        )
        leaders_df = checkpoint_and_cleanup(buckets_df.filter("nodes > 1"))
        by_node_and_leader = (
            prefilter_by_keys(bands_df, leaders_df.select("bucket"))
            .join(leaders_df, "bucket")
            .groupBy("node", "leader")
        )
        leader_bands_df = by_node_and_leader.agg(
            F.collect_list("band").alias("owned"), F.sum("nodes").alias("company")
        )
        members_df = checkpoint_and_cleanup(
            leader_bands_df.join(self._nodes.drop("fingerprint"), "node")
        )
        texts_df = self._docs.select(document_key().alias("key"), "text")
        return LshBuckets(members_df, texts_df, self._similarity, self._block_texts)

    def _forests(self, counting: bool) -> DataFrame:
        """Return each linked node's local ``root`` per tile or group and, if ``counting``, its local ``links`` count."""
        similarity = self._similarity

        def build_spanning_forest(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            links = verify_candidates(tile, similarity)
            copies = tile["copies"].to_numpy()
            link_counts = np.zeros(len(tile), np.int64)
            np.add.at(link_counts, links.left, copies[links.right])
            np.add.at(link_counts, links.right, copies[links.left])
            nodes = tile.select(["node", "doc_id"]).to_struct_array()
            forest = pa.table(
                {
                    "node": nodes,
                    "root": nodes.take(find_local_roots(len(tile), links)),
                    "links": link_counts,
                }
            )
            return forest.filter(link_counts > 0)

        # Store doc_id in the node struct to avoid a join on the root when looking up the cluster id.
        node_type = f"struct<node: long, doc_id: {self._id_type}>"
        schema = f"node {node_type}, root {node_type}, links long"
        groups_df = self._buckets.groups(all_linked=counting)
        forests_df = checkpoint_and_cleanup(
            self._buckets.tiles(groups_df).applyInArrow(build_spanning_forest, schema)
        ).union(groups_df)
        return forests_df if counting else forests_df.drop("links")

    def pairs(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``jaccard`` for all linked texts, identified by their ``original_id``."""
        similarity = self._similarity

        def list_pairs(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("node")
            left, right, jaccard = verify_candidates(tile, similarity)
            left_ids, right_ids = (
                tile["doc_id"].take(func(left, right))
                for func in (np.minimum, np.maximum)
            )
            return pa.table(
                {"left_id": left_ids, "right_id": right_ids, "jaccard": jaccard}
            )

        schema = f"left_id {self._id_type}, right_id {self._id_type}, jaccard double"
        return self._buckets.tiles().applyInArrow(list_pairs, schema)

    def classes(self) -> DataFrame:
        """Cluster near-duplicates and return ``doc_id``, ``class_id``, ``n_links`` and ``original_id`` for every row.

        ``class_id`` is the minimum id in the connected component, ``n_links`` counts the other directly
        linked rows, including exact duplicates, and ``original_id`` is the minimum id with the same words.
        """
        forests_df = self._forests(counting=True)
        link_counts_df = forests_df.groupBy("node.node").agg(
            F.sum("links").alias("links")
        )
        nodes_df = self._nodes.select(
            "node", "fingerprint", "copies", F.col("key.doc_id").alias("original_id")
        )
        clustered_nodes_df = nodes_df.join(link_counts_df, "node", "left").join(
            _resolve_roots(forests_df), "node", "left"
        )
        clustered_docs_df = self._sketches.select("key.doc_id", "fingerprint").join(
            clustered_nodes_df, "fingerprint", "left"
        )
        n_links = F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
        return clustered_docs_df.select(
            "doc_id",
            F.coalesce("root_id", "original_id", "doc_id").alias("class_id"),
            n_links.alias("n_links"),
            F.coalesce("original_id", "doc_id").alias("original_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the row with the minimum id in each cluster, preserving all columns.

        Rows known to be neither superseded by another row nor repeated are not shuffled.
        """
        representatives_df = self._nodes.join(
            _resolve_roots(self._forests(counting=False)), "node", "left_anti"
        ).select("key", "node")
        key_counts_df = self._sketches.groupBy("key").agg(
            F.count("*").alias("rows"), F.count("fingerprint").alias("worded")
        )
        is_superseded = (F.col("worded") > 0) & F.col("node").isNull()
        flagged_df = key_counts_df.join(representatives_df, "key", "left").filter(
            is_superseded | (F.col("rows") > 1)
        )
        key_col = unused_column_name(self._docs)
        duplicate_keys_df = checkpoint_and_cleanup(
            flagged_df.select(
                F.col("key").alias(key_col), is_superseded.alias("is_beaten")
            )
        )
        keyed_df = self._docs.withColumn(key_col, document_key())
        candidates_df = prefilter_by_keys(
            keyed_df, duplicate_keys_df.select(key_col)
        ).dropDuplicates([key_col])
        retained_df = candidates_df.join(
            duplicate_keys_df.filter("is_beaten").select(key_col), key_col, "left_anti"
        )
        return (
            prefilter_by_keys(keyed_df, duplicate_keys_df.select(key_col), invert=True)
            .drop(key_col)
            .union(retained_df.drop(key_col))
        )
