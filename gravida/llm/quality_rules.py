"""Line-level quality filtering, with rejection of documents that lose too much content.

Web text mixes prose with menus, boilerplate and noise. Document-level filtering would either keep
the noise or drop the prose with it. Instead, lines that fail a rule are removed first, and the
document is then accepted or rejected based on the fraction removed. All logic uses per-row column
expressions, so there is no shuffle and no Python runs on the executors.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.documents import text_or_empty, with_struct_fields
from gravida.llm.expressions import indices, let

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Sentence-ending punctuation. The wide terminators do not require trailing whitespace.
SENTENCE_TERMINATORS = ".!?…؟۔।።"
WIDE_SENTENCE_TERMINATORS = "。！？។။"

# Thai and Lao do not use sentence-ending punctuation.
UNPUNCTUATED_SCRIPT_RANGES = "฀-໿"

# Separators between navigation menu or breadcrumb entries.
MENU_SEPARATORS = "|>»›·•/"

# Common link and button labels, matched against the whole line.
LINK_LABELS = (
    "back to top",
    "click here",
    "continue reading",
    "learn more",
    "load more",
    "log in",
    "next page",
    "previous page",
    "read more",
    "see more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
    "subscribe",
)

# Labels of engagement counters, such as "12 comments".
COUNTER_LABEL_PATTERNS = (
    "comments?",
    "followers?",
    "likes?",
    "replies",
    "shares?",
    "views?",
)

# Phrases found in notices and placeholder text. Lines over MAX_BOILERPLATE_WORDS count as prose.
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "follow us on",
    "items in cart",
    "javascript is disabled",
    "lorem ipsum",
    "our newsletter",
    "privacy policy",
    "terms of service",
    "terms of use",
    "use cookies",
    "use of cookies",
    "uses cookies",
)
MAX_BOILERPLATE_WORDS = 40

LineRule = Callable[[Column], Column]


def is_menu(line: Column) -> Column:
    """Match lines with three or more delimited entries that average at most four words each."""
    n_separators = _count(line["text"], rf" [{MENU_SEPARATORS}](?= |$)")
    return n_separators >= F.greatest(F.lit(2), (line["n_words"] - 4) / 5)


def is_link_label(line: Column) -> Column:
    """Match lines that contain only a link label or an engagement counter."""
    label_pattern = rf"{_build_alternation_pattern(LINK_LABELS)}|\d[\d.,]*+k? (?:{'|'.join(COUNTER_LABEL_PATTERNS)})"
    return line["text"].rlike(
        rf"(?i)\A[^\p{{L}}\d]*+(?:{label_pattern})[^\p{{L}}\d]*+\z"
    )


def is_boilerplate(line: Column) -> Column:
    """Match short lines that contain a boilerplate phrase."""
    has_phrase = line["text"].rlike(
        rf"(?i)\b(?:{_build_alternation_pattern(BOILERPLATE_PHRASES)})\b"
    )
    return (line["n_words"] <= MAX_BOILERPLATE_WORDS) & has_phrase


def has_no_sentence(line: Column) -> Column:
    """Match lines with no sentence ending. A paragraph with only its last one truncated passes."""
    terminator_pattern = (
        rf"""[{SENTENCE_TERMINATORS}][\p{{Pe}}\p{{Pi}}\p{{Pf}}"']*+(?:\s|\[|$)"""
    )
    return ~line["text"].rlike(
        f"{terminator_pattern}|[{WIDE_SENTENCE_TERMINATORS}{UNPUNCTUATED_SCRIPT_RANGES}]"
    )


def is_symbol_noise(line: Column) -> Column:
    """Match lines where symbols and repeated punctuation ("!!") total at least 3 and 10% of chars."""
    n_noise_chars = _count(line["text"], f"[{re.escape(SYMBOLS)}]|[!?](?=[!?])")
    return n_noise_chars >= F.greatest(F.lit(3), line["n_chars"] / 10)


def is_shouting(line: Column) -> Column:
    """Match lines of five or more words that are mostly uppercase."""
    n_uppercase = _count(line["text"], r"\p{Lu}")
    return (line["n_words"] >= 5) & (2 * n_uppercase > line["n_chars"])


# Each rule takes a struct of a line's ``text``, ``n_words`` and ``n_chars`` (excluding whitespace).
LINE_RULES: Mapping[str, LineRule] = {
    "menu": is_menu,
    "link_label": is_link_label,
    "boilerplate": is_boilerplate,
    "symbol_noise": is_symbol_noise,
    "shouting": is_shouting,
    "no_sentence": has_no_sentence,
}


def clean_lines(
    docs: DataFrame, rules: Mapping[str, LineRule] = LINE_RULES, max_loss: float = 0.3
) -> DataFrame:
    """Remove lines that fail a rule from each ``text``, and flag whether enough content remains.

    ``removed_lines`` lists each removed line's zero-based ``number`` and first failed ``rule``.
    ``lost_share`` is the fraction of non-whitespace characters removed. A document is ``accepted``
    if that is at most ``max_loss`` and at least one word remains. Blank lines are always kept.

    Null text becomes an empty string, which has zero loss and is not accepted. Rows are processed
    independently, so duplicate rows get the same result and IDs are ignored.
    """

    def build_line_struct(text: Column) -> Column:
        def with_counts(words: Column) -> Column:
            counts = [
                F.size(words).alias("n_words"),
                _count_word_chars(words).alias("n_chars"),
            ]
            return F.struct(text.alias("text"), *counts)

        return let(_words(text), with_counts)

    def apply_rules(line: Column, line_number: Column) -> Column:
        failed_rule = F.when(line["n_words"] == 0, F.lit(None).cast("string"))
        for name, rule in rules.items():
            failed_rule = failed_rule.when(rule(line), name)
        return line.withField("number", line_number).withField("rule", failed_rule)

    def build_result(lines: Column) -> Column:
        valid_lines = F.filter(lines, lambda line: line["rule"].isNull())
        removed_lines = F.filter(lines, lambda line: line["rule"].isNotNull())
        removed_chars = _array_sum(removed_lines["n_chars"])
        total_chars = _array_sum(lines["n_chars"])
        lost_share = F.zeroifnull(F.try_divide(removed_chars, total_chars))
        reasons = F.transform(
            removed_lines, lambda line: line.dropFields("text", "n_words", "n_chars")
        )
        return F.struct(
            F.array_join(valid_lines["text"], "\n").alias("text"),
            reasons.alias("removed_lines"),
            lost_share.alias("lost_share"),
            ((lost_share <= max_loss) & (removed_chars < total_chars)).alias(
                "accepted"
            ),
        )

    lines = F.transform(
        F.transform(F.split(text_or_empty(), "\n"), build_line_struct), apply_rules
    )
    return with_struct_fields(
        docs,
        let(lines, build_result),
        "text",
        "removed_lines",
        "lost_share",
        "accepted",
    )


def with_text_statistics(docs: DataFrame, window_words: int = 5) -> DataFrame:
    """Add document-level counts. Words are split on ASCII whitespace, and null text has no words.

    Adds ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines``
    (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words covered by a
    repeated n-gram of ``window_words`` words, including its first occurrence).
    """
    text = text_or_empty()
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    n_dup_lines = let(
        lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    metrics = {
        "n_words": F.size,
        "word_chars": _count_word_chars,
        "n_symbols": lambda _: _count(text, f"[{re.escape(SYMBOLS)}]"),
        "n_dup_lines": lambda _: n_dup_lines,
        "n_repeat_words": lambda words: _count_words_in_repeated_ngrams(
            words, window_words
        ),
    }

    def compute_metrics(words: Column) -> Column:
        return F.struct(
            *[
                metric(words).cast("long").alias(name)
                for name, metric in metrics.items()
            ]
        )

    return with_struct_fields(docs, let(_words(text), compute_metrics), *metrics)


def with_quality(
    docs: DataFrame,
    *,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    rules: Mapping[str, LineRule] = LINE_RULES,
    max_loss: float = 0.3,
) -> DataFrame:
    """Add statistics for the original text, clean its lines, and add the ``kept`` flag.

    ``base_failed`` marks documents with too few words or too many words in repeated n-grams. Any
    other document is kept if ``clean_lines`` accepts it.
    """
    n_words = F.col("n_words")
    n_repeat_words = F.col("n_repeat_words")
    base_failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    cleaned_df = clean_lines(with_text_statistics(docs), rules, max_loss)
    return cleaned_df.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & F.col("accepted")}
    )


def _count_words_in_repeated_ngrams(words: Column, width: int) -> Column:
    """Count words in repeated n-grams, building and comparing only those with duplicate hashes."""

    def hash_ngrams(word_hashes: Column) -> Column:
        def hash_ngram(start: Column) -> Column:
            return F.xxhash64(
                *[F.get(word_hashes, start + offset) for offset in range(width)]
            )

        return F.transform(indices(F.size(word_hashes) - width + 1), hash_ngram)

    def build_ngram(start: Column) -> Column:
        ngram_text = F.array_join(F.slice(words, start + 1, width), " ")
        return F.struct(ngram_text.alias("words"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def non_overlapping_length(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(width))

        return _array_sum(F.transform(starts, non_overlapping_length))

    def count_repeated_words(hashes: Column) -> Column:
        # Pack 32 hash bits and the start index into one long, since integers sort much faster.
        packed = F.transform(
            hashes, lambda ngram_hash, start: F.shiftleft(ngram_hash, 32) + start
        )
        candidates = _filter_duplicates_by_key(packed, lambda x: F.shiftright(x, 32))
        starts = F.transform(candidates, lambda x: x.bitwiseAND(2**32 - 1).cast("int"))
        duplicates = _filter_duplicates_by_key(
            F.transform(starts, build_ngram), lambda ngram: ngram["words"]
        )
        exact_count = let(F.sort_array(duplicates["start"]), count_covered_words)
        return F.when(
            F.size(F.array_distinct(hashes)) < F.size(hashes), exact_count
        ).otherwise(0)

    return let(
        let(F.transform(words, lambda word: F.xxhash64(word)), hash_ngrams),
        count_repeated_words,
    )


def _filter_duplicates_by_key(
    values: Column, key_func: Callable[[Column], Column]
) -> Column:
    """Return elements whose key occurs more than once. The key must be their primary sort key."""

    def filter_sorted(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key_func(F.get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return key_func(value).eqNullSafe(prev_key) | key_func(value).eqNullSafe(
                next_key
            )

        return F.filter(sorted_values, is_duplicate)

    return let(F.sort_array(values), filter_sorted)


def _words(text: Column) -> Column:
    """Return ``WORD_PATTERN`` matches. Splitting on one literal character is faster than extraction."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count_word_chars(words: Column) -> Column:
    return F.length(F.array_join(words, ""))


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern))


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def _build_alternation_pattern(phrases: Iterable[str]) -> str:
    return "|".join(map(re.escape, phrases))
