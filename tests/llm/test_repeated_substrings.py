import hashlib
import os.path
import random
from collections import Counter
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gravida.llm.burrows_wheeler import build_lcp_array, build_suffix_array
from gravida.llm.queries import repeated_substring_removal
from gravida.llm.repeated_substrings import remove_repeated_substrings
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_results,
    sort_rows,
)


def brute_force_deduplicate(rows, length):
    """Yield each document's ID, removed byte ranges and retained bytes by counting every window."""
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for (doc_id, _), text in zip(rows, texts):
        removal_mask = bytearray(len(text))
        for start in range(len(text) - length + 1):
            if window_counts[text[start : start + length]] > 1:
                removal_mask[start : start + length] = b"\1" * length
        spans = [
            list(span)
            for is_removed, span in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        yield doc_id, [
            {"start": span[0], "end": span[-1] + 1} for span in spans
        ], retained


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 2, 256]), min_size=1, max_size=80),
    st.integers(1, 20),
)
def test_lcp_array_matches_bounded_common_prefix_lengths(values, limit):
    symbols = np.array(values, np.uint16)
    suffix_array = build_suffix_array(symbols, limit)
    rotations = [
        (values * (limit + 1))[start : start + limit] for start in suffix_array
    ]
    assert rotations == sorted(rotations) and sorted(suffix_array) == list(
        range(len(values))
    )
    expected = [
        len(os.path.commonprefix(pair)) for pair in zip([[], *rotations], rotations)
    ]
    assert build_lcp_array(symbols[suffix_array - 1], limit).tolist() == expected


def test_boundary_lengths_and_edge_cases_match_brute_force(spark):
    passage = generate_text(1, 80)
    other_passage = generate_text(2, 80)
    rows = [
        (1, f"<{passage[:200]}>"),
        (2, f"[{passage[:200]}]"),
        (3, f"<{other_passage[:199]}>"),
        (4, f"[{other_passage[:199]}]"),
        (5, "q" * 200),
        (6, "w" * 201),
        (7, "é" * 5_000),
        (8, generate_text(3, 80)[:150]),
        (9, generate_text(3, 80)[150:300]),
        (10, generate_text(3, 80)[:300]),
        (11, f"ä{generate_text(4, 60)}ä"),
        (12, f"Ĥ{generate_text(4, 60)}ö"),
        (
            13,
            f"{generate_text(5, 30_000)} {generate_text(6, 50)} {generate_text(7, 9_000)} {generate_text(6, 50)}",
        ),
        *make_edge_case_rows(generate_text(8, 60)),
    ]
    actual = collect_results(
        remove_repeated_substrings(make_documents_df(spark, rows)),
        "doc_id removed kept",
    )
    assert sort_rows(actual) == sort_rows(brute_force_deduplicate(rows, 200))
    retained_by_id = {doc_id: retained for doc_id, _, retained in actual}
    assert (
        retained_by_id[1],
        len(retained_by_id[3]),
        len(retained_by_id[5]),
        retained_by_id[6],
    ) == (b"<>", 201, 200, b"")
    assert retained_by_id[11] == b"\xc3\xa4" and len(retained_by_id[10]) == 300


def test_splitting_skewed_anchors_preserves_result(spark, without_broadcasts):
    rng = random.Random(0)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 12)))

    rows = [(n, f"{generate_noise()}common{generate_noise()}") for n in range(600)]
    result_df = remove_repeated_substrings(
        make_documents_df(spark, rows), min_length=10, max_anchor_bytes=400
    )
    assert sort_rows(collect_results(result_df, "doc_id removed kept")) == sort_rows(
        brute_force_deduplicate(rows, 10)
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_results(
            remove_repeated_substrings(make_documents_df(spark, [])), "kept"
        )
        == []
    )


def test_rejects_zero_min_length(spark):
    with pytest.raises(ValueError):
        remove_repeated_substrings(make_documents_df(spark, []), min_length=0)


def test_query_matches_brute_force_on_sample(spark, small_sample):
    rows = read_rows(small_sample, "documents", "doc_id text")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    expected = [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(retained),
            len(spans),
            hashlib.sha256(retained).hexdigest(),
        )
        for doc_id, spans, retained in brute_force_deduplicate(rows, 200)
    ]
    assert sorted(repeated_substring_removal(spark, small_sample).collect()) == sorted(
        expected
    )
