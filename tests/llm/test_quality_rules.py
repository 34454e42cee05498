import random
import re
import unicodedata
from collections import Counter

import pytest

from gravida.llm import quality_rules, queries
from gravida.llm.quality_rules import LINE_RULES, clean_lines, with_quality
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_results,
    sort_rows,
)
from tests.support import get_physical_plan, rows

STATISTIC_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed"
)

# Synthetic web page lines mapped to the rule each one fails, or None if it passes.
LINES = {
    "Home | News | About us | Contact": "menu",
    "Shop » Garden tools » Spades": "menu",
    "Read more...": "link_label",
    "  1,204 Comments ": "link_label",
    "This site uses cookies. By staying you agree.": "boilerplate",
    "© 2024 Example Ltd. All rights reserved.": "boilerplate",
    "Cheap$$$ watches### here***.": "symbol_noise",
    "Wow!! So!! Good!!": "symbol_noise",
    "THE BEST OFFER YOU WILL EVER SEE.": "shouting",
    "spades rakes hoes shears gloves": "no_sentence",
    "Version 2.5 of example.com": "no_sentence",
    "": None,
    " \t\r": None,
    "The river rose overnight, and the bridge was closed.\r": None,
    'She asked, "Is it safe?"': None,
    "It reopened in May.[3]": None,
    "The first sentence ends. The second breaks off in the": None,
    "If a > b and b > c, then the first of the three is plainly the greatest.": None,
    "NASA and the ESA paid $5, or 3% more.": None,
    "Read more books, and you will sleep better.": None,
    f"{generate_text(1, 40)} is what the privacy policy says.": None,
    "川が増水した。橋は閉鎖された": None,
    "แม่น้ำขึ้นสูงในตอนกลางคืน": None,
}


def reference_statistics(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[n : n + 5]) for n in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        n + k for n, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def ends_a_sentence(line):
    closing_categories = ("Pe", "Pi", "Pf")
    chars = [
        c
        for c in line
        if c not in "\"'" and unicodedata.category(c) not in closing_categories
    ]
    return any(
        (char in quality_rules.SENTENCE_TERMINATORS and next_char in " \t\r\v\f[")
        or char in quality_rules.WIDE_SENTENCE_TERMINATORS
        or unicodedata.name(char, "").startswith(("THAI ", "LAO "))
        for char, next_char in zip(chars, [*chars[1:], " "])
    )


def failed_rule(line):
    words = re.findall(r"[^\x20\x09-\x0D]+", line)
    n_chars = sum(map(len, words))
    lowered = line.lower()
    n_separators = sum(
        part in {*quality_rules.MENU_SEPARATORS} for part in line.split(" ")[1:]
    )
    label = lowered.strip("".join(c for c in lowered if not c.isalnum()))
    number, _, suffix = label.partition(" ")
    has_counter_label = any(
        re.fullmatch(pattern, suffix)
        for pattern in quality_rules.COUNTER_LABEL_PATTERNS
    )
    is_counter = has_counter_label and re.fullmatch(r"\d[\d.,]*k?", number)
    has_boilerplate = any(
        re.search(rf"\b{p}\b", lowered) for p in quality_rules.BOILERPLATE_PHRASES
    )
    n_noise_chars = sum(
        a in "#*$%&|<>" or {a, b} <= {*"!?"} for a, b in zip(line, f"{line[1:]} ")
    )
    failures = {
        "menu": n_separators >= 2
        and len(words) - n_separators <= 4 * (n_separators + 1),
        "link_label": label in quality_rules.LINK_LABELS or is_counter,
        "boilerplate": len(words) <= 40 and has_boilerplate,
        "symbol_noise": n_noise_chars >= 3 and 10 * n_noise_chars >= n_chars,
        "shouting": len(words) >= 5 and 2 * sum(map(str.isupper, line)) > n_chars,
        "no_sentence": not ends_a_sentence(line),
    }
    return next((rule for rule, fails in failures.items() if words and fails), None)


def build_expected_result(text):
    lines = (text or "").split("\n")
    failed_rules = [*map(failed_rule, lines)]
    sizes = [len(re.sub(r"[\x20\x09-\x0D]", "", line)) for line in lines]
    removed_chars = sum(size for size, rule in zip(sizes, failed_rules) if rule)
    return (
        "\n".join(line for line, rule in zip(lines, failed_rules) if not rule),
        [
            {"number": number, "rule": rule}
            for number, rule in enumerate(failed_rules)
            if rule
        ],
        not reference_statistics(text)[-1] and 10 * removed_chars <= 3 * sum(sizes),
    )


def test_cleaned_texts_and_verdicts_match_reference(spark, small_sample):
    rng = random.Random(1)
    # Build synthetic lines from fragments chosen so that many fall right at a rule's threshold.
    fragments = [
        "word",
        "LOUD",
        "ÉTÉ",
        "|",
        "»",
        "end.",
        "(so.)",
        "!?",
        "#1",
        "3k likes",
        "Sign in",
    ]
    lines = [
        " ".join(rng.choices(fragments, k=rng.randint(1, 16))) for _ in range(1000)
    ]
    lines += [*LINES, *(f"{generate_text(seed, 25)}." for seed in range(500))]
    input_rows = [
        (-n, "\n".join(rng.choices(lines, k=rng.randint(1, 8))))
        for n in range(100, 500)
    ]
    input_rows += [
        *read_rows(small_sample, "documents", "doc_id text"),
        *make_edge_case_rows(generate_text(1, 30)),
    ]
    result_df = with_quality(make_documents_df(spark, input_rows).repartition(4))
    actual = collect_results(result_df, "doc_id text removed_lines kept")
    assert sort_rows(actual) == sort_rows(
        (doc_id, *build_expected_result(text)) for doc_id, text in input_rows
    )
    assert {line["rule"] for *_, removed, _ in actual for line in removed} == {
        *LINE_RULES
    }


def test_removes_failing_lines_and_preserves_line_order(spark):
    cleaned_df = clean_lines(make_documents_df(spark, [(1, "\n".join(LINES))]))
    ((text, removed),) = collect_results(cleaned_df, "text removed_lines")
    rule_by_line = {list(LINES)[line["number"]]: line["rule"] for line in removed}
    assert rule_by_line == {line: rule for line, rule in LINES.items() if rule}
    assert text == "\n".join(line for line, rule in LINES.items() if not rule)


def test_rejects_documents_exceeding_max_loss(spark):
    texts = ["abc\ndefghi.", "abcd\nefghi.", "abc", "abc.", "\n", None]
    cleaned_df = clean_lines(make_documents_df(spark, enumerate(texts)), max_loss=0.3)
    assert sorted(collect_results(cleaned_df, "doc_id text lost_share accepted")) == [
        (0, "defghi.", 0.3, True),
        (1, "efghi.", 0.4, False),
        (2, "", 1.0, False),
        (3, "abc.", 0.0, True),
        (4, "\n", 0.0, False),
        (5, "", 0.0, False),
    ]


def test_supports_custom_rules(spark):
    rules = {"short": lambda line: line["n_words"] < 3}
    cleaned_df = clean_lines(
        make_documents_df(spark, [(1, "a b\na b c")]), rules, max_loss=1
    )
    assert collect_results(cleaned_df, "text removed_lines") == [
        ("a b c", [{"number": 0, "rule": "short"}])
    ]


def test_statistics_match_reference_on_edge_case_repetitive_and_long_texts(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "#",
        "𠮷",
        " ",
        " ",
        " ",
        " ",
        "\n",
        "\r",
        "\x0b",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(0, 80))) for _ in range(100)]
    texts += [" ".join(rng.choices("ab", k=n)) for n in range(60)]
    long_text = generate_text(2, 200_000)
    texts += [
        long_text,
        f"{long_text} {long_text[:500]}",
        "x " * 200_000,
        "y" * 10**6,
        "A line.\n" * 100_000,
    ]
    texts += ["." * 10**6, " |" * 300_000, "1" * 10**6, f".{')' * 10**6}x"]
    input_rows = [*enumerate(texts), *make_edge_case_rows(generate_text(1, 30))]
    actual = collect_results(
        with_quality(make_documents_df(spark, input_rows)),
        f"doc_id {STATISTIC_COLUMNS}",
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, *reference_statistics(text)) for doc_id, text in input_rows
    )


def test_sample_statistics_are_exact_and_verdicts_agree_with_labels(spark, sample):
    verdicts_df = queries.quality_verdicts(spark, sample)
    assert not re.search("Python|Arrow|Pandas", get_physical_plan(verdicts_df))
    actual = rows(verdicts_df, f"doc_id {STATISTIC_COLUMNS} kept")
    texts = sorted(read_rows(sample, "documents", "doc_id text"))
    assert [row[:-1] for row in actual] == [
        (doc_id, *reference_statistics(text)) for doc_id, text in texts
    ]
    assert not any(failed and kept for *_, failed, kept in actual)

    predictions = {doc_id: kept for doc_id, *_, failed, kept in actual if not failed}
    labels = read_rows(sample, "labels", "doc_id quality")
    matches = [
        predictions[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert sum(matches) / len(matches) > 0.9


@pytest.mark.parametrize("operator", [clean_lines, with_quality])
def test_handles_empty_input(spark, operator):
    assert (
        collect_results(operator(make_documents_df(spark, [])), "text accepted") == []
    )
