import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from gravida.llm.crowds import find_clique_links, find_isolated_nodes
from gravida.llm.documents import document_key
from gravida.llm.shingles import build_shingle_hash_sets
from gravida.sources.scratch import stored
from tests.llm.corpus import make_documents_df

WORDS = [f"w{n}" for n in range(40)]


def make_candidate_group(spark, word_lists, teams=1):
    """Build a candidate group from word lists, with unigram shingles and two copies per text."""
    candidates_df = make_documents_df(
        spark, enumerate(map(" ".join, word_lists))
    ).select(
        document_key().alias("node"),
        "text",
        F.size(F.split("text", " ")).alias("shingles"),
        F.lit(2).cast("long").alias("copies"),
        (F.col("doc_id") % teams).alias("leader"),
        F.lit(len(word_lists) // teams).alias("size"),
        F.lit(3).alias("blocks"),
        (F.col("doc_id") % 3).alias("block"),
    )
    return stored(candidates_df)


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2), Fraction(1)])
def test_all_clique_pairs_meet_jaccard_threshold(spark, threshold):
    rng = random.Random(0)
    word_lists = [WORDS] * 100 + [
        rng.sample(WORDS, rng.randint(28, 40))
        + [f"x{n}.{k}" for k in range(rng.randint(0, 8))]
        for n in range(300)
    ]
    members = find_clique_links(
        make_candidate_group(spark, word_lists, teams=2), threshold, 1
    ).collect()
    assert {(row.parent.id, row.links) for row in members} == {
        (0, 2 * len(members) - 2)
    }
    shingle_sets = [set(word_lists[row.node.id]) for row in members]
    min_jaccard = min(
        Fraction(len(a & b), len(a | b)) for a, b in combinations(shingle_sets, 2)
    )
    assert len(members) >= 100 and threshold <= min_jaccard < threshold + Fraction(
        1, 20
    )


def test_texts_without_shared_shingles_form_no_clique(spark):
    candidates_df = make_candidate_group(spark, [[word] for word in WORDS])
    assert find_clique_links(candidates_df, Fraction(4, 5), 1).isEmpty()


def test_text_at_similarity_threshold_is_not_isolated(spark):
    word_lists = [WORDS[:8], [*WORDS[:8], "a", "b"], [*WORDS[:8], "c", "d", "e"], ["f"]]
    isolated_nodes = find_isolated_nodes(
        make_candidate_group(spark, word_lists), Fraction(4, 5), 1
    ).collect()
    assert sorted(row.node.id for row in isolated_nodes) == [2, 3]


def test_blank_texts_have_no_shingles():
    assert [
        len(array) for array in build_shingle_hash_sets(pa.array(["", " \n"]), 5)
    ] == [0, 0]
    assert build_shingle_hash_sets(pa.array(["", "a a a", "A"]), 1)[1].tolist() == [
        1,
        2,
    ]
