import random
from collections import Counter

import pytest

from gravida.llm.line_dedup import remove_repeated_lines
from gravida.llm.queries import repeated_line_removal
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_results,
    sort_rows,
)
from tests.support import get_physical_plan


def get_line_runs(lines, min_lines):
    """Yield the line numbers and contents of every run of up to ``min_lines`` non-blank lines."""
    non_blank = [
        (n, line.strip(" \t\r")) for n, line in enumerate(lines) if line.strip(" \t\r")
    ]
    for length in range(1, min_lines + 1):
        for start in range(len(non_blank) - length + 1):
            yield zip(*non_blank[start : start + length])


def reference_line_dedup(rows, min_lines, min_words=10):
    """Yield each row's id, line count, removed line count and text, using a set of seen runs."""
    seen = set()
    run_counts = Counter(
        run for _, text in rows for _, run in get_line_runs(text.split("\n"), min_lines)
    )
    for doc_id, text in sorted(rows):
        lines, removed = text.split("\n") if text else [], set()
        for line_numbers, run in get_line_runs(lines, min_lines):
            duplicate_words = len(" ".join(run).split()) * (run_counts[run] - 1)
            if run in seen and (
                len(run) == min_lines or (min_words and duplicate_words >= min_words)
            ):
                removed.update(range(line_numbers[0], line_numbers[-1] + 1))
            seen.add(run)
        cleaned_text = "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )
        yield doc_id, len(lines), len(removed), cleaned_text


@pytest.mark.parametrize("min_words", [None, 10])
@pytest.mark.parametrize(("min_lines", "gram_lines"), [(3, 2), (5, 2), (1, 1)])
def test_removes_repeated_runs_after_first_occurrence(
    spark, without_broadcasts, min_lines, gram_lines, min_words
):
    rng = random.Random(min_lines)
    lines = ["a", "a", "a", " a\r", "b", "c", "d", "é", "", " "]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(0, 16))))
        for n in range(-50, 350)
    ]
    rows.append(
        (400, "\n".join(map(str, [*range(20_000), *range(5_000, 15_000), "end"])))
    )
    cleaned_df = remove_repeated_lines(
        make_documents_df(spark, rows),
        min_lines=min_lines,
        gram_lines=gram_lines,
        min_words=min_words,
    )
    actual = collect_results(cleaned_df, "doc_id n_lines n_lines_removed text")
    assert sorted(actual) == list(reference_line_dedup(rows, min_lines, min_words))


def test_removes_duplicate_paragraphs_and_boilerplate_but_keeps_incidental_repeats(
    spark,
):
    paragraph = generate_text(1, 60)
    line_pair = f"{generate_text(2, 5)}\n\n{generate_text(3, 5)}"
    short_line = generate_text(4, 9)
    cjk_line = "一二三四五六七八九𠮷"
    cases = [
        *[(text, text) for text in (paragraph, line_pair, cjk_line, "Subscribe")],
        (paragraph, ""),
        (f"top\n{paragraph}\nbottom", "top\nbottom"),
        (f"{line_pair}\nown", "own"),
        (cjk_line, ""),
        *[(f"page {n}\nSubscribe", f"page {n}") for n in range(10)],
        *[(text, text) for text in [short_line, cjk_line[1:]] * 2 + ["Yes"] * 10],
    ]
    inputs, expected = zip(*cases)
    cleaned_df = remove_repeated_lines(make_documents_df(spark, enumerate(inputs)))
    assert sorted(collect_results(cleaned_df, "doc_id text")) == list(
        enumerate(expected)
    )


def test_duplicate_rows_do_not_inflate_line_frequency(spark):
    rows = [(1, "Yes")] * 20 + [(2, "Yes")]
    assert (
        sorted(
            collect_results(
                remove_repeated_lines(make_documents_df(spark, rows)), "doc_id text"
            )
        )
        == rows
    )


def test_handles_edge_case_rows(spark):
    run = "\n".join(generate_text(n, 5) for n in range(3))
    unchanged_rows = make_edge_case_rows("one line")
    rows = [
        (5, run),
        (5, run),
        (6, f"top\n{run}\n\nbottom"),
        (None, f"{run}\nown"),
        *unchanged_rows,
    ]
    cleaned_df = remove_repeated_lines(make_documents_df(spark, rows))
    expected = [
        (5, run),
        (5, run),
        (6, "top\n\nbottom"),
        (None, "own"),
        *unchanged_rows,
    ]
    assert sort_rows(collect_results(cleaned_df, "doc_id text")) == sort_rows(expected)


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_on_sample(spark, sample):
    result_df = repeated_line_removal(spark, sample)
    assert "Python" not in get_physical_plan(
        result_df
    ) and "Arrow" not in get_physical_plan(result_df)
    assert sorted(result_df.collect()) == list(
        reference_line_dedup(read_rows(sample, "documents", "doc_id text"), 3)
    )
