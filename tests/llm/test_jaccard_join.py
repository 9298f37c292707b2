"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    create_documents_df,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import rows, table
from trafficlens.execution import BROADCAST_LIMIT_SETTING
from trafficlens.llm import shingles, verification
from trafficlens.llm.jaccard_join import (
    SimilarityJoinConfig,
    drop_near_duplicates,
    compute_similarity_classes,
)
from trafficlens.llm.lsh_forest import LSHForest, miss_probability


def brute_force_similarity_classes(texts):
    tokenized = [(text or "").lower().split() for text in texts]
    shingle_sets = [
        {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        for words in tokenized
    ]
    classes, degrees = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 5 * len(shingle_sets[i] & shingle_sets[j]) >= 4 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            degrees[i], degrees[j] = degrees[i] + 1, degrees[j] + 1
            low, high = sorted((classes[i], classes[j]))
            classes = [low if label == high else label for label in classes]
    return list(zip(range(len(texts)), classes, degrees))


def generate_similarity_edge_cases():
    """Generate a transitive chain, a near-threshold cluster, a shared passage, duplicates and a pair at exactly 0.8."""
    words = prose(0, 400).split()
    rng = random.Random(0)
    texts = [" ".join(words[start : start + 100]) for start in range(0, 300, 6)]
    for i in range(80):
        edited = prose(1, 90).split()
        edited[rng.randrange(90)] = f"edit{i}"
        texts.append(" ".join(edited))
    texts += [f"{prose(2)} {prose(seed, rng.randint(1, 40))}" for seed in range(10, 70)]
    texts += [texts[60]] * 30 + [
        texts[3].upper(),
        prose(3, 44),
        prose(3, 54),
        prose(4, 43),
        prose(4, 54),
    ]
    return rng.sample(texts, len(texts))


def test_each_similar_pair_is_counted_once_across_tiles_without_broadcasts(
    spark, settings
):
    settings(
        {
            BROADCAST_LIMIT_SETTING: -1,
            "spark.sql.execution.arrow.maxRecordsPerBatch": 50,
        }
    )
    texts = generate_similarity_edge_cases()
    assert rows(
        compute_similarity_classes(
            create_documents_df(spark, texts), SimilarityJoinConfig(block_documents=16)
        )
    ) == brute_force_similarity_classes(texts)


def test_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    words = prose(0, 200).split()
    captured_routes = []
    original_compare = verification._compare_in_tiles
    texts = [" ".join([*words[:i], "edited", *words[i + 1 :]]) for i in range(200)]
    monkeypatch.setattr(
        verification,
        "_compare_in_tiles",
        lambda *args: captured_routes.append(args[1]) or original_compare(*args),
    )
    classes_df = compute_similarity_classes(
        create_documents_df(spark, texts), SimilarityJoinConfig(block_documents=16)
    )
    assert (
        rows(classes_df)
        == brute_force_similarity_classes(texts)
        == [(doc_id, 0, 199) for doc_id in range(200)]
    )
    assert captured_routes[0].where("size(meets) > 0").isEmpty()


def test_sample_documents_match_brute_force(spark):
    texts = read_sample_column("documents", "text")
    assert rows(
        compute_similarity_classes(create_documents_df(spark, texts))
    ) == brute_force_similarity_classes(texts)


def test_handles_edge_case_rows(spark):
    long_text = prose(5, 100_000)
    input_rows = [
        (1, None),
        (2, None),
        (3, " "),
        (4, "a b"),
        (5, "A\nb "),
        (6, long_text),
        (7, f"{long_text} more"),
    ]
    input_rows += [(8, "twice"), (8, "twice"), (None, "twice"), (9, None), (9, None)]
    docs = with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, input_rows))
    expected = [
        (None, None, 0),
        (1, 1, 0),
        (2, 2, 0),
        (3, 3, 0),
        (4, 4, 1),
        (5, 4, 1),
        (6, 6, 1),
        (7, 6, 1),
    ]
    assert rows(compute_similarity_classes(docs)) == [
        *expected,
        (8, 8, 1),
        (8, 8, 1),
        (9, 9, 0),
        (9, 9, 0),
    ]

    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert [doc_id for (doc_id,) in rows(deduplicated_df, "doc_id")] == [
        None,
        1,
        2,
        3,
        4,
        6,
        8,
        9,
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(drop_near_duplicates(create_documents_df(spark, []))) == []


def test_prefix_lengths_are_longest_that_meet_target_recall():
    forest = LSHForest()
    single_partner_lengths = forest.prefix_lengths(0.8, partners=1)
    many_partner_lengths = forest.prefix_lengths(0.8, partners=1000)
    assert (
        sum(many_partner_lengths)
        < sum(single_partner_lengths)
        < sum(forest.prefix_lengths(0.95, partners=1))
    )
    assert (
        miss_probability(0.8, single_partner_lengths)
        <= 1 - forest.recall
        < miss_probability(0.8, [length + 1 for length in single_partner_lengths])
    )
    with pytest.raises(ValueError, match="too few"):
        forest.prefix_lengths(0.1, partners=1)


def test_minhash_collisions_are_independent_and_match_jaccard_similarity():
    items = np.random.default_rng(0).integers(2**64, size=(400, 100), dtype=np.uint64)
    multipliers = shingles.permutation_multipliers(256)
    collisions = np.array(
        [
            shingles.minhash_signature(row[:90], multipliers)
            == shingles.minhash_signature(row[10:], multipliers)
            for row in items
        ]
    )
    assert collisions.mean() == pytest.approx(0.8, abs=0.01)
    assert collisions.reshape(-1, 4).all(axis=1).mean() == pytest.approx(
        0.8**4, abs=0.015
    )


def test_intersection_sizes_with_frequent_and_rare_items(monkeypatch):
    monkeypatch.setattr(shingles, "MEETINGS_PER_STEP", 50)
    monkeypatch.setattr(shingles, "COLUMNS_PER_STEP", 4)
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.zipf(1.3, 40) % 3000) for _ in range(150)]
    expected = [
        [len(np.intersect1d(left, right)) for right in sets[60:]] for left in sets[:60]
    ]
    assert shingles.intersection_sizes(sets[:60], sets[60:]).tolist() == expected
