import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cohortline.llm import queries
from cohortline.llm.components import connected_components
from cohortline.llm.jaccard import JaccardJoin
from cohortline.llm.minhash import (
    SimilarityConfig,
    compare_with_anchor,
    compute_sketches,
)
from tests.helpers import make_df, collect_sorted, total_shuffle_write_bytes
from tests.llm import corpora
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    make_documents_df,
    generate_text,
    words_of,
)


def brute_force_edges(texts):
    words_by_id = {
        doc_id: words_of(text)
        for doc_id, text in sorted(texts.items())
        if words_of(text)
    }
    ngrams = {
        doc_id: {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        for doc_id, words in words_by_id.items()
    }
    edges = {}
    for left, right in combinations(ngrams, 2):
        min_size, max_size = sorted([len(ngrams[left]), len(ngrams[right])])
        if 5 * min_size >= 4 * max_size and 9 * (
            overlap := len(ngrams[left] & ngrams[right])
        ) >= 4 * (min_size + max_size):
            edges[left, right] = overlap / (min_size + max_size - overlap)
    return edges


def reference_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    while any(component_ids[src] != component_ids[dst] for src, dst in edges):
        for src, dst in edges:
            component_ids[src] = component_ids[dst] = min(
                component_ids[src], component_ids[dst]
            )
    return component_ids


def brute_force_clusters(texts):
    edges = brute_force_edges(texts)
    component_ids = reference_connected_components(texts, edges)
    return [
        (doc_id, component_ids[doc_id], sum(doc_id in edge for edge in edges))
        for doc_id in sorted(texts)
    ]


def apply_random_edits(text, seed, num_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_lsh_banding_achieves_target_recall():
    config = SimilarityConfig(recall=0.9, max_hashes=64)
    bands, rows = config.banding()
    # Each pair shares 40 of 50 n-grams, so its Jaccard similarity is exactly the threshold.
    texts = [
        " ".join(generate_text(seed, 54).split()[:num_words])
        for seed in range(2_000)
        for num_words in (44, 54)
    ]
    hashes = (
        compute_sketches(pa.array(texts), 5, bands, rows).field("bands").to_pylist()
    )
    recall = (
        sum(
            bool(set(left) & set(right))
            for left, right in zip(hashes[::2], hashes[1::2])
        )
        / 2_000
    )
    assert (bands, rows) == (8, 6) and recall == pytest.approx(
        1 - (1 - 0.8**rows) ** bands, abs=0.02
    )
    assert SimilarityConfig().banding() == (35, 5) and SimilarityConfig(
        threshold=1
    ).banding() == (1, 192)
    with pytest.raises(ValueError, match="more than 4 hashes"):
        SimilarityConfig(max_hashes=4).banding()


def test_texts_close_to_same_anchor_are_pairwise_similar():
    words = generate_text(0, 204).split()
    # The anchor has 200 n-grams. Trimming 20 from opposite ends gives two texts exactly at the threshold.
    trimmed = [
        " ".join(part)
        for part in (words, words[20:], words[:-20], words[21:], words[40:], words[41:])
    ]
    texts = [
        *trimmed,
        *(apply_random_edits(trimmed[0], seed, seed % 8) for seed in range(80)),
    ]
    results = compare_with_anchor(
        np.arange(len(texts)), pa.array(texts), SimilarityConfig()
    ).to_pylist()
    edges = brute_force_edges(dict(enumerate(texts)))
    close_ids = [i for i, result in enumerate(results) if result["is_close"]]
    assert (
        close_ids[:4] == [0, 1, 2, 6]
        and len(close_ids) > 30
        and set(combinations(close_ids, 2)) <= set(edges)
    )
    assert [result["is_linked"] for result in results[1:]] == [
        (0, i) in edges for i in range(1, len(texts))
    ]
    assert (edges[1, 2], edges[0, 4], (2, 3) in edges, results[0]["slack"]) == (
        0.8,
        0.8,
        False,
        40,
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    shuffled = rng.sample(range(100, 160), 60)
    edges = [
        *zip(range(40), range(1, 41)),
        *zip(shuffled, shuffled[1:]),
        *((299, leaf) for leaf in range(200, 300)),
    ]
    edges += [(rng.randrange(300, 400), rng.randrange(300, 400)) for _ in range(70)]
    expected = [
        (node, root)
        for node, root in reference_connected_components(range(400), edges).items()
        if node != root
    ]
    assert (
        collect_sorted(
            connected_components(make_df(spark, "one long, other long", edges))
        )
        == expected
    )


@pytest.mark.parametrize("block_texts", [7, 256])
def test_large_near_duplicate_cluster_matches_brute_force(spark, block_texts):
    near_duplicates = [
        apply_random_edits(generate_text(0, 120), seed, seed % 4) for seed in range(90)
    ]
    overlapping = [
        f"{generate_text(1, 60)} {generate_text(seed, seed)}" for seed in range(2, 30)
    ]
    texts = dict(
        enumerate(
            [
                *near_duplicates,
                *overlapping,
                near_duplicates[1].upper(),
                "X!",
                *corpora.EDGE_CASE_TEXTS,
            ]
        )
    )
    join = JaccardJoin(
        make_documents_df(spark, texts.values()), block_texts=block_texts
    )
    expected = brute_force_clusters(texts)
    actual = collect_sorted(join.classes())
    original_ids = {original_id for *_, original_id in actual}
    assert [row[:3] for row in actual] == expected
    assert collect_sorted(join.pairs()) == [
        (*pair, jaccard)
        for pair, jaccard in brute_force_edges(texts).items()
        if {*pair} <= original_ids
    ]
    assert collect_sorted(join.deduplicated(), "doc_id") == sorted(
        {(class_id,) for _, class_id, _ in expected}
    )


def test_shuffle_scales_linearly_with_near_duplicates_and_shared_passages(spark):
    def measure_shuffle_bytes(size):
        near_duplicates = [f"{generate_text(0, 100)} copy{i}" for i in range(size)]
        overlapping = [
            f"{generate_text(1, 84)} {generate_text(seed, 21)}"
            for seed in range(2, size)
        ]
        # The shared passage has 80 n-grams, so a text matches it with 20 extra n-grams but not with 21.
        threshold_pair = [
            generate_text(1, 84),
            f"{generate_text(1, 84)} {generate_text(size, 20)}",
        ]
        bytes_before = total_shuffle_write_bytes(spark)
        clusters_df = JaccardJoin(
            make_documents_df(spark, [*near_duplicates, *threshold_pair, *overlapping]),
            block_texts=8,
        ).classes()
        expected = (
            [(0, size - 1)] * size
            + [(size, 1)] * 2
            + [(doc_id, 0) for doc_id in range(size + 2, 2 * size)]
        )
        assert collect_sorted(clusters_df, "class_id", "n_links") == expected
        return total_shuffle_write_bytes(spark) - bytes_before

    assert measure_shuffle_bytes(400) < 5 * measure_shuffle_bytes(80)


def test_threshold_is_inclusive_and_long_texts_are_not_truncated(spark):
    words = generate_text(0, 55).split()
    long_text = generate_text(1, 150_000)
    texts = [
        *(" ".join(words[:size]) for size in (44, 54, 55)),
        long_text,
        f"{long_text} end",
        f"{long_text} {generate_text(2, 50_000)}",
    ]
    assert collect_sorted(
        JaccardJoin(make_documents_df(spark, texts)).pairs(), "left_id", "right_id"
    ) == [(0, 1), (1, 2), (3, 4)]


def test_handles_null_ids_duplicate_ids_and_duplicate_rows(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (5, text_a),
        (5, text_a),
        (None, f"{text_a} more"),
        (5, text_b),
        (None, "alone"),
        (8, None),
        (8, None),
        (9, ""),
    ]
    docs_df = corpora.with_conflicting_columns(make_df(spark, DOCUMENTS_SCHEMA, rows))
    join = JaccardJoin(docs_df)
    expected = [
        (None, None, 0),
        (None, 5, 2),
        (5, 5, 0),
        (5, 5, 2),
        (5, 5, 2),
        (8, 8, 0),
        (8, 8, 0),
        (9, 9, 0),
    ]
    assert collect_sorted(join.classes(), "doc_id", "class_id", "n_links") == expected
    deduplicated_df = join.deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text") == [
        (None, "alone"),
        *sorted([(5, text_a), (5, text_b)]),
        (8, None),
        (9, ""),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_handles_empty_input_and_empty_texts(spark, rows):
    join = JaccardJoin(make_df(spark, DOCUMENTS_SCHEMA, rows))
    assert (
        join.classes().count(),
        join.deduplicated().count(),
        join.pairs().count(),
    ) == (len(rows), len(rows), 0)


def test_near_duplicate_query_matches_brute_force(spark, sample):
    texts = {
        doc_id: text
        for doc_id, text, *_ in corpora.read_sample_rows(sample, "documents")
    }
    assert collect_sorted(
        queries.near_duplicate_classes(spark, sample)
    ) == brute_force_clusters(texts)
