import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from gravida.llm import near_duplicates
from gravida.llm.components import find_connected_components
from gravida.llm.lsh_forest import Forest
from gravida.llm.near_duplicates import drop_near_duplicates, with_similarity_class
from gravida.llm.queries import near_duplicate_classes
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_results,
    sort_rows,
)


def reference_near_duplicates(rows):
    """Yield each row's id, class id and link count, using exact pairwise Jaccard similarity."""
    shingle_sets = []
    inverted_index = defaultdict(list)
    for i, (_, text) in enumerate(rows):
        words = (text or "").lower().split()
        shingle_sets.append(
            {tuple(words[n : n + 5]) for n in range(max(len(words) - 4, bool(words)))}
        )
        for shingle in shingle_sets[-1]:
            inverted_index[shingle].append(i)
    neighbors = []
    for i, shingles in enumerate(shingle_sets):
        overlaps = Counter(
            j for shingle in shingles for j in inverted_index[shingle] if j != i
        )
        neighbors.append(
            {
                j
                for j, n in overlaps.items()
                if 5 * n >= 4 * (len(shingles) + len(shingle_sets[j]) - n)
            }
        )
    for i, (doc_id, _) in enumerate(rows):
        visited, frontier = set(), {i}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbors[j] for j in frontier)) - visited
        ids = [rows[j][0] for j in visited if rows[j][0] is not None]
        yield doc_id, min(ids, default=None), len(neighbors[i])


def make_near_duplicates(count, replacement_rate):
    rng = random.Random(0)
    base = generate_text(1, 120).split()
    return [
        (
            n,
            " ".join(
                f"x{n}" if rng.random() < replacement_rate else word for word in base
            ),
        )
        for n in range(count)
    ]


def test_handles_large_cluster_transitive_chain_threshold_and_edge_cases(
    spark, without_broadcasts
):
    chain_words = generate_text(2, 500).split()
    unique_words = [f"w{n}" for n in range(104)]
    rows = make_near_duplicates(200, 0.012)
    rows += [
        (1000 + n * 7 % 30, " ".join(chain_words[n * 9 : n * 9 + 104]))
        for n in range(30)
    ]
    rows += [
        (2000 + n, " ".join(part))
        for n, part in enumerate([unique_words, unique_words[:84], unique_words[21:]])
    ]
    rows += [
        (3000, generate_text(3, 40_000)),
        (3001, generate_text(3, 39_000).upper()),
        (3002, "a b"),
        (3003, "A\nb"),
    ]
    rows += make_edge_case_rows(generate_text(4, 60))
    classes_df = with_similarity_class(make_documents_df(spark, rows), block_texts=32)
    actual = collect_results(classes_df, "doc_id class_id n_links")
    assert sort_rows(actual) == sort_rows(reference_near_duplicates(rows))
    assert {(2000, 2000, 1), (2001, 2000, 1), (2002, 2002, 0), (1029, 1000, 2)} <= set(
        actual
    )


def test_keeps_one_document_per_class(spark):
    text = generate_text(1, 60)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, [(7, text), (7, text), *make_edge_case_rows(text)])
    )
    expected = [
        (7, text),
        (None, None),
        *enumerate(EDGE_CASE_TEXTS, -len(EDGE_CASE_TEXTS)),
    ]
    assert sort_rows(collect_results(deduplicated_df, "doc_id text")) == sort_rows(
        expected
    )


def test_assigns_outliers_of_large_cluster_to_correct_class(spark):
    rows = make_near_duplicates(150, 0.025)
    deduplicated_df = drop_near_duplicates(
        make_documents_df(spark, rows), block_texts=4
    )
    assert sorted(collect_results(deduplicated_df, "doc_id")) == sorted(
        {row[1:2] for row in reference_near_duplicates(rows)}
    )


def test_large_candidate_groups_avoid_all_pairs_comparison(spark, monkeypatch):
    base = generate_text(1, 150).split()
    passage = generate_text(2, 75)
    original_tiles = near_duplicates._tiles
    tile_row_counts = []
    rows = [
        (n, " ".join([*base[: n % 150], f"x{n}", *base[n % 150 + 1 :]]))
        for n in range(400)
    ]
    rows += [(1000 + n, f"{passage} {generate_text(1000 + n, 25)}") for n in range(400)]
    # Add an exact duplicate of a clique member, a text linked to only part of the clique, and a
    # near duplicate of one of the singletons.
    rows += [
        (500, rows[7][1]),
        (-1, " ".join(base[:127])),
        (2000, f"{rows[-1][1]} more"),
    ]

    def tiles_spy(*args):
        tile_row_counts.append(original_tiles(*args).count())
        return original_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_tiles", tiles_spy)
    classes_df = with_similarity_class(make_documents_df(spark, rows), block_texts=4)
    assert sorted(collect_results(classes_df, "doc_id class_id n_links")) == sorted(
        reference_near_duplicates(rows)
    )
    # All-pairs tiling of the first group alone would replicate each of its texts 100 times.
    assert sum(tile_row_counts) < 5 * len(rows)


def test_handles_empty_input(spark):
    assert with_similarity_class(make_documents_df(spark, [])).count() == 0


def test_prefixes_are_shortened_only_enough_to_reach_target_recall():
    forest, weights = Forest(), np.ones(1)
    high_sim_lengths, low_sim_lengths = (
        forest.shorten(np.array([s]), weights, 0.9999) for s in (0.95, 0.8)
    )
    assert set(high_sim_lengths) == {forest.depth} and set(low_sim_lengths) == {6, 7}
    assert (
        np.prod(1 - 0.8**low_sim_lengths)
        <= 0.0001
        < np.prod(1 - 0.8 ** np.append(7, low_sim_lengths[1:]))
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Forest(trees=2).shorten(np.array([0.8]), weights, 0.9999)


def test_finds_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [*zip(path, path[1:]), *[(500, leaf) for leaf in range(100, 400)]]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node int, parent int"
    )
    expected = [(n, 0) for n in range(1, 40)] + [
        (n, 100) for n in [*range(101, 400), 500]
    ]
    assert sorted(find_connected_components(edges_df).collect()) == expected


def test_query_matches_reference_on_sample(spark, sample):
    expected = reference_near_duplicates(read_rows(sample, "documents", "doc_id text"))
    assert sorted(near_duplicate_classes(spark, sample).collect()) == sorted(expected)
