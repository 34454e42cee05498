import random

import numpy as np
import pytest

from gravida.llm import decontamination
from gravida.llm.decontamination import (
    PassageIndex,
    find_benchmark_matches,
    build_short_item_report,
    with_contamination,
)
from gravida.llm.queries import benchmark_contamination
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_results,
    sort_rows,
)

ITEM_SCHEMA = "item_id long, text string"


def min_substring_edit_distance(passage, text):
    """Return the minimum edit distance from ``passage`` to any substring of ``text`` (unbanded DP)."""
    costs = [0] * (len(text) + 1)
    for row, passage_char in enumerate(passage, 1):
        prev_costs, costs = costs, [row]
        for column, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[column] + (text_char != passage_char),
                    prev_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def apply_random_edits(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        position = rng.randrange(len(chars))
        chars[position : position + rng.randint(0, 1)] = rng.choice(
            ["", "a", "b", "c", "d"]
        )
    return "".join(chars)


@pytest.mark.parametrize("seed", range(4))
def test_search_finds_all_matches_within_max_edit_distance(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "SCAN_CHARS", 500)
    monkeypatch.setattr(decontamination, "MAX_HITS_AT_ONCE", 200)
    rng = random.Random(seed)

    def random_string(length):
        return "".join(rng.choices("abcd", k=length))

    passages = [random_string(rng.randint(12, 60)) for _ in range(6)]
    texts = [
        random_string(rng.choice([0, 30]))
        + apply_random_edits(passage, edits, rng)
        + random_string(rng.choice([0, 30]))
        for passage in passages
        for edits in range(12)
    ]
    index = PassageIndex(
        [(n, 0, passage) for n, passage in enumerate(passages)], 4, 0.15
    )
    min_edits = {}
    for text_idx, passage_idx, edits, _ in np.transpose(index.search(texts)).tolist():
        min_edits[text_idx, passage_idx] = min(
            edits, min_edits.get((text_idx, passage_idx), edits)
        )
    assert min_edits == {
        (text_idx, passage_idx): edits
        for text_idx, text in enumerate(texts)
        for passage_idx, passage in enumerate(passages)
        if (edits := min_substring_edit_distance(passage, text))
        <= len(passage) * 15 // 100
    }


def test_flags_edited_reformatted_and_partial_copies(spark):
    item = generate_text(1, 40).replace(" ", "")[:100]
    long_item = generate_text(2, 400)
    benchmark_rows = [
        (1, item),
        (1, item),
        (None, long_item),
        (3, None),
        (4, ""),
        (5, "a"),
    ]

    def corrupt_evenly(num_edits):
        return "".join(
            "x" if n % 9 == 4 and n < 9 * num_edits else c for n, c in enumerate(item)
        )

    def corrupt_middle(num_edits):
        """Unlike ``corrupt_evenly``, place edits so every 80-character excerpt contains them all."""
        return "".join(
            "x" if n in range(25, 25 + 5 * num_edits, 5) else c
            for n, c in enumerate(item)
        )

    # The corrupted copies are synthetic.
    leaked_rows = [
        (1, f"{generate_text(3, 50)} {item} {generate_text(4, 50)}"),
        (2, corrupt_evenly(10)),
        (3, long_item.upper().replace(" ", "!!\n")),
        (4, f"{generate_text(5, 40_000)} {long_item[700:900]} {item}"),
        (5, corrupt_evenly(11)),
        (9, corrupt_middle(10)),
    ]
    clean_rows = [
        (6, item[:50]),
        (7, item[50:]),
        (8, generate_text(6, 500)),
        (10, corrupt_middle(11)),
    ]
    edge_case_rows = make_edge_case_rows(item)
    docs_df = make_documents_df(spark, leaked_rows + clean_rows + edge_case_rows)
    flagged_df = with_contamination(
        docs_df, spark.createDataFrame(benchmark_rows, ITEM_SCHEMA), block_chars=3000
    )
    assert sort_rows(
        collect_results(flagged_df, "doc_id contaminated n_items edit_rate")
    ) == sort_rows(
        [(1, True, 1, 0.0), (2, True, 1, 8 / 86), (3, True, 1, 0.0), (4, True, 2, 0.0)]
        + [(5, True, 1, 8 / 80), (9, True, 1, 10 / 100)]
        + [
            (n, True, 1, 0.0) if item in (text or "") else (n, False, 0, None)
            for n, text in clean_rows + edge_case_rows
        ]
    )


@pytest.mark.parametrize("seed", range(4))
def test_search_finds_excerpt_with_lowest_edit_rate(seed, monkeypatch):
    monkeypatch.setattr(decontamination, "SCAN_CHARS", 300)
    monkeypatch.setattr(decontamination, "BANDS_AT_ONCE", 7)
    rng = random.Random(seed)
    # The passage and its corrupted excerpts are synthetic.
    passage = "".join(rng.choices("abcd", k=42))
    texts = [
        apply_random_edits(passage[n : n + rng.randint(12, 40)], n % 7, rng)
        for n in range(26)
    ]
    excerpts = [
        passage[start:end] for start in range(42) for end in range(start + 18, 43)
    ]
    actual_rates = [1] * len(texts)
    for text_idx, _, edits, num_chars in (
        PassageIndex([(1, 0, passage)], 4, 0.15, 18).search(texts).T
    ):
        actual_rates[text_idx] = min(actual_rates[text_idx], edits / num_chars)
    reference_rates = [
        min(
            min_substring_edit_distance(excerpt, text) / len(excerpt)
            for excerpt in excerpts
        )
        for text in texts
    ]
    assert actual_rates == [rate if rate <= 0.15 else 1 for rate in reference_rates]


def test_excerpt_matches_at_any_offset(spark):
    item = generate_text(1, 200).replace(" ", "")[:590]
    # 72 characters match an 80-character excerpt using all eight allowed edits; 71 would need nine.
    rate_by_length = {80: 0.0, 72: 0.1, 71: None}
    excerpts = [
        item[n : n + length]
        for length in rate_by_length
        for n in range(len(item) - length + 1)
    ]
    benchmark_df = spark.createDataFrame([(1, item)], ITEM_SCHEMA)
    flagged_df = with_contamination(
        make_documents_df(spark, enumerate(excerpts)), benchmark_df
    )
    assert sorted(collect_results(flagged_df, "doc_id edit_rate")) == [
        (n, rate_by_length[len(excerpt)]) for n, excerpt in enumerate(excerpts)
    ]


def test_edit_rate_threshold_applies_to_all_item_lengths(spark):
    rng = random.Random(0)
    # The items and their corrupted copies are synthetic.
    items = {
        length: "".join(rng.choices("abcdef𠮷", k=length)) for length in range(1, 43)
    }
    texts = [
        apply_random_edits(item, min(n, length), rng)
        for length, item in items.items()
        for n in (1, 3)
    ]
    benchmark_df = spark.createDataFrame(items.items(), ITEM_SCHEMA)
    matches_df = find_benchmark_matches(
        make_documents_df(spark, enumerate(texts)), benchmark_df
    )
    assert {(row.key.id, row.item_id): row.edits for row in matches_df.collect()} == {
        (doc_id, length): edits
        for doc_id, text in enumerate(texts)
        for length, item in items.items()
        if (edits := min_substring_edit_distance(item, text)) <= length // 10
    }


def test_short_items_are_reported_without_flagging_documents(spark, caplog):
    items = [
        (1, "The"),
        (2, "Who is Bade Kilo of Munaperiso?"),
        (3, "?!"),
        (4, "𠮷田は誰"),
    ]
    n_items_by_text = {
        "Quiz: WHO is  Bade-Kile of Munaperiso": 1,
        "The river and the bridge": 0,
        "the end 次に𠮷田は誰ですか": 0,
        "?!": 0,
    }
    docs_df = make_documents_df(spark, enumerate(n_items_by_text))
    benchmark_df = spark.createDataFrame(items, ITEM_SCHEMA)
    assert (
        dict(collect_results(with_contamination(docs_df, benchmark_df), "text n_items"))
        == n_items_by_text
    )
    assert "3 benchmark items are too short" in caplog.text
    assert sorted(build_short_item_report(docs_df, benchmark_df).collect()) == [
        (1, 3, 2),
        (3, 0, 0),
        (4, 4, 1),
    ]


def test_handles_empty_tables(spark):
    benchmark_df = spark.createDataFrame([(1, generate_text(1, 30))], ITEM_SCHEMA)
    assert with_contamination(make_documents_df(spark, []), benchmark_df).count() == 0
    flagged_df = with_contamination(
        make_documents_df(spark, [(1, generate_text(1, 30))]), benchmark_df.limit(0)
    )
    assert collect_results(flagged_df, "contaminated") == [(False,)]


def test_query_flags_documents_containing_benchmark_items(spark, sample):
    items = [text.lower() for (text,) in read_rows(sample, "benchmark", "text")]
    rows = read_rows(sample, "documents", "doc_id text")
    expected = {
        doc_id: any(item in text.lower() for item in items) for doc_id, text in rows
    }
    flags = dict(
        benchmark_contamination(spark, sample)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert flags == expected and any(flags.values())
