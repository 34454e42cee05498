import random
import struct
from collections import Counter

import pytest
import xxhash
from pyspark.sql import functions as F

from gravida.llm.fingerprints import (
    fingerprint_similarity,
    order_minhash,
    with_fingerprint,
)
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    collect_results,
)
from tests.support import get_physical_plan


def spark_hash(*values):
    """Return Spark's xxhash64 of the given byte strings as an unsigned integer."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest


def reference_order_minhash(text, k, tuple_size, num_tuples):
    """Compute Order MinHash naively, re-ranking all occurrence-indexed k-mers for each tuple."""
    words = text.encode().split()
    occurrences = Counter()
    ranks = []
    kmers = [spark_hash(*words[pos : pos + k]) for pos in range(len(words))]
    for pos, kmer in enumerate(kmers):
        occurrence_hash = spark_hash(
            struct.pack("<q", kmer >> 32), struct.pack("<i", occurrences[kmer])
        )
        ranks.append((occurrence_hash >> 32 << 31) + pos)
        occurrences[kmer] += 1
    fingerprint = ""
    for offset in (i * (2**63 // num_tuples - 1) for i in range(num_tuples)):
        ranked = sorted(
            range(len(kmers)), key=lambda pos: (ranks[pos] - offset) % 2**63
        )
        selected = sorted((ranked * tuple_size)[:tuple_size])
        fingerprint += f"{spark_hash(*[struct.pack('<Q', kmers[pos]) for pos in selected]) >> 32:08x}"
    return fingerprint


@pytest.mark.parametrize("shape", [(2, 2, 64), (1, 3, 5)])
def test_fingerprint_matches_reference_order_minhash(spark, shape):
    texts = [
        generate_text(n, n_words, "a b")
        for n, n_words in enumerate([0, 1, 2, 3, 10, 700])
    ] + ["x " * 300]
    options = dict(zip(("k", "tuple_size", "tuples"), shape))
    result_df = with_fingerprint(make_documents_df(spark, enumerate(texts)), **options)
    assert dict(collect_results(result_df, "text fingerprint")) == {
        t: reference_order_minhash(t, *shape) for t in texts
    }


def test_similarity_decreases_with_edits_reordering_and_repetition(spark):
    words = generate_text(1, 3000).split()

    def replace_words(fraction):
        rng = random.Random(0)
        return ["other" if rng.random() < fraction else word for word in words]

    halves_swapped = words[1500:] + words[:1500]
    doubled = words * 2
    unrelated = generate_text(2, 3000).split()
    variants = [
        words,
        replace_words(0.02),
        replace_words(0.15),
        halves_swapped,
        doubled,
        unrelated,
    ]
    docs = make_documents_df(spark, enumerate(map(" ".join, variants)))
    original_hash, variant_hash = (
        order_minhash(text, tuples=512)
        for text in (F.lit(" ".join(words)), F.col("text"))
    )
    actual = [
        similarity
        for _, similarity in sorted(
            docs.select(
                "doc_id", fingerprint_similarity(original_hash, variant_hash)
            ).collect()
        )
    ]
    assert actual == pytest.approx([1, 0.85, 0.32, 0.5, 0.25, 0], abs=0.07)
    assert actual[0] == 1


def test_handles_edge_case_rows(spark):
    long_text = "word " * 100_000
    rows = [
        (1, long_text),
        (2, long_text + generate_text(1, 50_000)),
        (3, "日本語"),
        (4, "日 本 語"),
        *make_edge_case_rows("a b c"),
    ]
    result_df = with_fingerprint(make_documents_df(spark, rows).repartition(2))
    assert "Python" not in get_physical_plan(result_df)
    actual = collect_results(result_df, "text fingerprint")
    fingerprints = dict(actual)
    assert len(actual) == len(rows) and set(actual) == set(fingerprints.items())
    assert {len(fingerprint) for fingerprint in fingerprints.values()} == {512}
    assert (
        fingerprints[None] == fingerprints[""] == fingerprints[" "] != fingerprints["a"]
    )
    assert (
        fingerprints["日本語"] == fingerprints["日 本 語"]
        and fingerprints[long_text] != fingerprints[rows[1][1]]
    )
    assert with_fingerprint(make_documents_df(spark, [])).count() == 0


def test_similarity_to_null_is_null(spark):
    assert (
        spark.range(1)
        .select(fingerprint_similarity(F.lit("0" * 8), F.lit(None)))
        .first()[0]
        is None
    )
