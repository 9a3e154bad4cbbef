import random
import string
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents_frame,
    replace_words,
    indexed_documents_frame,
    generate_text,
    records,
    split_words,
)
from tests.support import frame, rows
from watchtally.llm.kernels.simhash import fingerprint_texts
from watchtally.llm.kernels.vantage_tree import shard_links, shard_pairs
from watchtally.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from watchtally.llm.vantage_trees import find_pairs_within_radius, assign_tree_shards


def reference_fingerprint(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    starts = range(max(len(words) - 2, bool(words)))
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
            for i in starts
        ],
        np.uint64,
    )
    unsigned = sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & (1 << bit)) > len(hashes)
    )
    return unsigned - (unsigned >> 63 << 64)


def brute_force_close_pairs(points, radius):
    points = np.unique(points)
    bits = points.view(np.uint64)
    left_indices, right_indices = np.nonzero(
        np.triu(np.bitwise_count(bits[:, None] ^ bits) <= radius, 1)
    )
    return set(zip(points[left_indices].tolist(), points[right_indices].tolist()))


def propagate_min_labels(labels, pairs):
    labels = dict(labels)
    while mismatched_pairs := [(a, b) for a, b in pairs if labels[a] != labels[b]]:
        for a, b in mismatched_pairs:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def brute_force_groups(texts):
    """Return ``(fingerprint, component_id)`` for each text, using its index as the document id."""
    fingerprints = [reference_fingerprint(text) for text in texts]
    components = propagate_min_labels(
        {fp: fingerprints.index(fp) for fp in fingerprints},
        brute_force_close_pairs(fingerprints, 3),
    )
    return [(fp, components[fp]) for fp in fingerprints]


def generate_clustered_fingerprints(seed, n_chains):
    """Generate scattered chains of similar fingerprints, a dense cluster, and many with the same low 32 bits."""
    rng = random.Random(seed)
    points = []
    for _ in range(n_chains):
        points.append(rng.getrandbits(64))
        for _ in range(rng.randrange(5)):
            points.append(
                points[-1]
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
            )
    points += [points[0] ^ rng.getrandbits(10) << 27 for _ in range(400)]
    points += [rng.getrandbits(32) << 32 for _ in range(600)]
    points += [point ^ 7 << rng.randrange(32, 61) for point in points[-200:]]
    return np.unique(np.array(points, np.uint64).view(np.int64))


@settings(max_examples=100, deadline=None)
@given(st.lists(st.none() | st.text("aAÉé \n ", max_size=30), min_size=1))
def test_fingerprints_match_brute_force(texts):
    actual = fingerprint_texts(3, pa.array(texts, pa.string())).field("fingerprint")
    assert actual.to_pylist() == [reference_fingerprint(text) for text in texts]


@pytest.mark.parametrize("radius", [0, 1, 3, 6])
def test_shard_search_finds_all_pairs_and_sparse_links_preserve_components(radius):
    points = generate_clustered_fingerprints(radius, 500)
    shards = [
        pa.table({"tree": [tree] * len(points), "fingerprint": points})
        for tree in (0, 1)
    ]
    pairs, links = (
        {
            (pair["a"], pair["b"])
            for shard in shards
            for pair in search(radius, shard).to_pylist()
        }
        for search in (shard_pairs, shard_links)
    )
    assert pairs == brute_force_close_pairs(points, radius)
    initial_labels = {point: point for point in points.tolist()}
    assert propagate_min_labels(initial_labels, links) == propagate_min_labels(
        initial_labels, pairs
    ) and len(links) < 2 * len(points)


def test_finds_pairs_across_shard_boundaries(spark):
    points = generate_clustered_fingerprints(9, 800)
    fingerprints = frame(
        spark, [(point,) for point in [*points.tolist(), None]], "fingerprint BIGINT"
    )
    actual = rows(
        find_pairs_within_radius(fingerprints, 3, shard_size=500).select("a", "b")
    )
    assert actual == sorted(brute_force_close_pairs(points, 3))


def test_shard_size_and_replication_are_bounded(spark):
    shards = assign_tree_shards(
        spark.range(20_000).select(xxhash64("id").alias("fingerprint")),
        3,
        shard_size=2_000,
    )
    sizes = [size for _, _, size in rows(shards.groupBy("tree", "node").count())]
    assert max(sizes) <= 2_000 and sum(sizes) < 5 * 20_000


def test_groups_match_brute_force(spark, without_broadcasts):
    originals = [generate_text(seed, 600) for seed in range(6)]
    texts = [
        replace_words(text, *range(0, 10 * n_edits, 10))
        for n_edits in range(12)
        for text in originals
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        originals[0].upper(),
        generate_text(7, 220_000),
        *[originals[1]] * 50,
    ]
    expected = brute_force_groups(texts)
    actual = collect_by_id(
        near_duplicate_groups(indexed_documents_frame(spark, texts).repartition(3))
    )
    assert [
        (actual[doc_id]["fingerprint"], actual[doc_id]["component_id"])
        for doc_id in range(len(texts))
    ] == expected
    assert any(
        ((fp ^ expected[component_id][0]) % 2**64).bit_count() > 3
        for fp, component_id in expected
    ), "No chain was tested"


def test_keeps_one_row_per_duplicate_group(spark):
    a, b, c, d = (generate_text(seed, 80) for seed in range(4))
    input_rows = [
        (5, a),
        (2, a.upper()),
        (None, a),
        (3, b),
        (3, b),
        (3, c),
        (None, d),
        (None, d),
        (8, None),
        (9, ""),
    ]
    documents = documents_frame(spark, input_rows).withColumns(
        {name: lit(1) for name in ("key", "fingerprint")}
    )
    deduplicated_df = drop_near_duplicates(documents)
    assert deduplicated_df.columns == documents.columns
    expected = [(2, a.upper()), (3, b), (3, c), (None, d), (8, None)]
    assert Counter(
        (record["doc_id"], record["text"]) for record in records(deduplicated_df)
    ) == Counter(expected)


def test_empty_input_returns_empty_output(spark):
    assert drop_near_duplicates(indexed_documents_frame(spark, [])).count() == 0
