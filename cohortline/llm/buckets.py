"""Partitioning of MinHash bucket members into tasks of bounded size.

Buckets are keyed by their leader (minimum node). Each leader's members are split into blocks, and
each pair of blocks forms a tile. The tile count would be quadratic for a hot leader, one that needs
more than one block. Each text under a hot leader is therefore first compared with a central text of
that leader, the anchor, and two exact pruning rules eliminate most tiles:

* Texts close to the same anchor are pairwise linked, and texts linked to it are at least connected.
  Such a group, typically near-duplicates, needs no tiles for its internal pairs.
* A text with too many n-grams that occur in no other text under a hot leader cannot be linked to any
  of them. Such an isolated text, which typically shares only a passage, is removed from its hot leaders.
"""

from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema
from pyspark.sql.types import StructType

from cohortline.functions.columns import union_all
from cohortline.llm.frames import checkpoint_and_cleanup
from cohortline.llm.minhash import (
    COMPARISON_TYPE,
    SimilarityConfig,
    compare_with_anchor,
)
from cohortline.operators.skew import prefilter_by_keys

MAX_BLOCK_TEXTS = 256
MAX_BLOCK_NGRAMS = 400_000


def _group_round_robin(df: DataFrame, task_index: Column) -> GroupedData:
    """Group rows by leader and task, assigning each leader's tasks to consecutive partitions.

    Hash partitioning would put several full-size tasks in the same partition.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    partition_id = F.pmod(F.hash("leader") + task_index, F.lit(num_partitions)).cast(
        "int"
    )
    assigned_df = df.withColumns({"number": task_index, "slot": partition_id})
    return assigned_df.repartitionById(num_partitions, "slot").groupBy(
        "slot", "leader", "number"
    )


def _assign_block(num_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node", "leader"), num_blocks_col)


class LshBuckets:
    """The LSH buckets of a corpus, given as ``texts`` with columns ``key`` and ``text``.

    ``members`` has one row per ``node`` and ``leader``, with the node's ``key``, ``copies``, ``n_grams``
    and ``bands``, plus ``owned`` (the bands whose buckets have this leader) and ``company`` (the total
    size of those buckets).
    """

    def __init__(
        self,
        members: DataFrame,
        texts: DataFrame,
        similarity: SimilarityConfig,
        block_texts: int,
    ):
        self._members = members
        self._texts = texts
        self._similarity = similarity
        self._block_texts = block_texts

    def groups(self, all_linked: bool) -> DataFrame:
        """Group nodes by anchor and return ``node``, ``root`` and ``links``.

        ``root`` is the group's minimum node, and ``links`` counts the documents of its other nodes.
        Every group is connected. With ``all_linked``, groups are narrower and their nodes are pairwise linked.
        """
        matched_df = self._compared.where(
            ~F.col("is_anchor") & F.col("is_close" if all_linked else "is_linked")
        )
        nodes_df = matched_df.select(
            F.struct("node", "doc_id").alias("node"), "anchor", "copies"
        )
        totals_df = checkpoint_and_cleanup(
            nodes_df.groupBy("anchor").agg(
                F.min("node").alias("root"), F.sum("copies").alias("documents")
            )
        )
        return checkpoint_and_cleanup(
            nodes_df.join(totals_df, "anchor").selectExpr(
                "node", "root", "documents - copies AS links"
            )
        )

    def tiles(self, groups_df: DataFrame | None = None) -> GroupedData:
        """Return tiles covering every linked candidate pair, except pairs within one group of ``groups_df``.

        A leader's largest group (``core``) gets its own inner blocks, which are paired only with outer blocks.
        """
        label_dfs = (
            []
            if groups_df is None
            else [groups_df.select("node.node", F.col("root.node").alias("group"))]
        )
        node_groups_df = union_all(
            [self._loners.withColumn("group", F.col("node")), *label_dfs]
        )
        is_pruned = F.array_contains("crowds", F.col("leader")).eqNullSafe(True)
        members = self._members.join(node_groups_df, "node", "left").where(~is_pruned)
        with_counts_df = members.join(
            self._block_counts(members), "leader", "left"
        ).fillna({"outer": 1, "inner": 0})

        in_core = F.col("group") == F.col("core")
        num_outer = F.col("outer")
        block = F.when(in_core, num_outer + _assign_block("inner")).otherwise(
            _assign_block("outer")
        )
        partner_blocks = F.sequence(
            F.lit(0),
            F.when(in_core, num_outer).otherwise(num_outer + F.col("inner")) - 1,
        )
        blocks_df = self._with_texts(
            with_counts_df.where(num_outer > 0), self._members
        ).withColumn("block", block)
        paired_df = blocks_df.withColumn("partner", F.explode(partner_blocks))
        tile_coords = F.least("block", "partner").alias("low"), F.greatest(
            "block", "partner"
        ).alias("high")
        passthrough_cols = (
            "leader",
            "outer",
            "block",
            "node",
            "key.doc_id",
            "copies",
            "bands",
            "owned",
            "text",
        )
        tiles_df = paired_df.select(
            *tile_coords, *passthrough_cols, F.coalesce("group", "node").alias("group")
        )
        triangle_rows = F.least("high", "outer")
        return _group_round_robin(
            tiles_df,
            F.shiftright(triangle_rows * (triangle_rows + 1), 1)
            + (F.col("high") - triangle_rows) * num_outer
            + F.col("low"),
        )

    def _blocks(self, num_texts: Column, num_ngrams: Column) -> Column:
        return F.least(
            F.ceil(
                F.greatest(num_texts / self._block_texts, num_ngrams / MAX_BLOCK_NGRAMS)
            ),
            num_texts,
        )

    def _block_counts(self, members: DataFrame) -> DataFrame:
        """Return ``core`` and the ``inner`` and ``outer`` block counts of leaders with a core or several outer blocks."""
        group_sizes_df = members.groupBy("leader", "group").agg(
            F.count("*").alias("texts"), F.sum("n_grams").alias("grams")
        )
        is_group = F.col("group").isNotNull() & (F.col("texts") > 1)
        core = F.max(F.when(is_group, F.struct("texts", "grams", "group")))
        core_texts = F.zeroifnull(core.texts)
        core_ngrams = F.zeroifnull(core.grams)
        counts_df = group_sizes_df.groupBy("leader").agg(
            core.group.alias("core"),
            self._blocks(core_texts, core_ngrams).alias("inner"),
            self._blocks(
                F.sum("texts") - core_texts, F.sum("grams") - core_ngrams
            ).alias("outer"),
        )
        return checkpoint_and_cleanup(
            counts_df.where((F.col("inner") > 0) | (F.col("outer") > 1))
        )

    def _with_texts(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return df.join(
            prefilter_by_keys(self._texts, keys_df.select("key")).dropDuplicates(
                ["key"]
            ),
            "key",
        )

    def _crowded(self) -> DataFrame:
        """Return the nodes under hot leaders, listing each node's hot leaders in ``crowds``.

        ``home`` is the node's primary leader: the hot leader with the largest total bucket size (``company``).
        """
        block_counts_df = self._members.groupBy("leader").agg(
            self._blocks(F.count("*"), F.sum("n_grams")).alias("blocks")
        )
        hot_members_df = self._members.join(
            checkpoint_and_cleanup(block_counts_df.where("blocks > 1")),
            "leader",
            "left_semi",
        )
        primary_leader = F.max_by("leader", F.struct("company", "leader")).alias("home")
        by_node = hot_members_df.groupBy("node", "key", "copies", "n_grams")
        return checkpoint_and_cleanup(
            by_node.agg(
                primary_leader,
                F.collect_list("leader").alias("crowds"),
                F.sum("company").alias("company"),
            )
        )

    @cached_property
    def _compared(self) -> DataFrame:
        """The ``COMPARISON_TYPE`` result for each node under a hot leader against its primary leader's ``anchor``.

        The anchor is replicated to every block and sorted first.
        """
        nodes_df = self._crowded()
        similarity = self._similarity
        node_cols = ("node", "key", "copies", "crowds")
        is_primary = (F.col("leader") == F.col("home")).cast("long")
        anchor = F.max_by(
            F.struct(*node_cols), F.struct("company", -F.col("node"))
        ).alias("anchor")
        num_blocks = self._blocks(
            F.sum(is_primary), F.sum(is_primary * F.col("n_grams"))
        ).alias("blocks")
        by_leader = nodes_df.withColumn("leader", F.explode("crowds")).groupBy("leader")
        primary_leaders_df = checkpoint_and_cleanup(
            by_leader.agg(anchor, num_blocks).where("blocks > 0")
        )

        assigned_df = nodes_df.withColumnRenamed("home", "leader").join(
            primary_leaders_df.drop("anchor"), "leader"
        )
        members_df = assigned_df.select(
            "leader", *node_cols, F.lit(False), F.array(_assign_block("blocks"))
        )
        anchors_df = primary_leaders_df.select(
            "leader", "anchor.*", F.lit(True), F.sequence(F.lit(0), F.col("blocks") - 1)
        )
        combined_df = members_df.union(anchors_df).toDF(
            "leader", *node_cols, "is_anchor", "blocks"
        )
        passthrough_cols = ["node", "doc_id", "copies", "crowds", "is_anchor"]
        with_texts_df = self._with_texts(combined_df, nodes_df).withColumn(
            "doc_id", F.col("key.doc_id")
        )
        blocks_df = with_texts_df.select(
            "leader", F.explode("blocks").alias("block"), *passthrough_cols, "text"
        )
        schema = StructType(
            [
                *blocks_df.select(*passthrough_cols).schema,
                *from_arrow_type(COMPARISON_TYPE),
            ]
        ).toNullable()

        def compare_block(block: pa.Table) -> pa.Table:
            block = block.sort_by([("is_anchor", "descending")])
            comparisons = compare_with_anchor(
                block["node"].to_numpy(), block["text"].combine_chunks(), similarity
            )
            return pa.table(
                [*block.select(passthrough_cols).columns, *comparisons.flatten()],
                schema=to_arrow_schema(schema),
            )

        return checkpoint_and_cleanup(
            _group_round_robin(blocks_df, F.col("block")).applyInArrow(
                compare_block, schema
            )
        )

    @cached_property
    def _loners(self) -> DataFrame:
        """``node`` and ``crowds`` of isolated nodes, which have more unique n-grams than a link allows (``slack``)."""
        non_anchor_node = F.when(~F.col("is_anchor"), F.col("node")).alias("node")
        by_ngram = self._compared.select(
            non_anchor_node, F.explode("grams").alias("gram")
        ).groupBy("gram")
        unique_ngrams_df = by_ngram.agg(
            F.when(F.count("*") == 1, F.max("node")).alias("node")
        ).where("node IS NOT NULL")
        unique_counts_df = (
            self._compared.select(non_anchor_node, "crowds", "slack")
            .dropna()
            .join(unique_ngrams_df.groupBy("node").count(), "node")
        )
        return checkpoint_and_cleanup(
            unique_counts_df.where("count > slack").select("node", "crowds")
        )
