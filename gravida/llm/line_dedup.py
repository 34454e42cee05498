"""Corpus-wide deduplication of lines and runs of lines, using winnowing.

Each n-gram of consecutive lines is hashed, and the minimum hash in each sliding window becomes a
fingerprint (Schleimer, Wilkerson and Aiken, 2003). A run of ``min_lines`` lines spans a full
window, so all its copies are guaranteed to share a fingerprint. Positions with a duplicated
fingerprint are expanded in both directions into candidate runs, and each run is joined to its
first occurrence. Longer matches are the union of these runs.

A single paragraph or boilerplate line is too short to span a window, so each line is also its own
fingerprint. Duplicated lines are expanded into shorter runs, which are filtered by word count and
number of copies.

Each position joins to at most one other row, so boilerplate that appears in most documents costs
no more than other text. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.documents import (
    UNSPACED_SCRIPT_RANGES,
    join_document_results,
    document_key,
    text_or_empty,
)
from gravida.llm.execution import salted_join
from gravida.llm.expressions import indices, let
from gravida.sources.scratch import stored

_WHITESPACE_CHARS = " \t\r"
_WORD_BREAK_PATTERN = (
    rf"[{_WHITESPACE_CHARS}]+|[{UNSPACED_SCRIPT_RANGES}](?!\z)[{_WHITESPACE_CHARS}]*"
)


def remove_repeated_lines(
    docs: DataFrame,
    *,
    min_lines: int = 3,
    gram_lines: int = 2,
    min_words: int | None = 10,
) -> DataFrame:
    """Remove lines and runs of lines that duplicate one starting earlier in the corpus.

    To ignore coincidental repeats, a run is removed only if it has ``min_lines`` lines, or if its
    later copies total at least ``min_words`` words: by default ten words repeated once, five
    twice, or one ten times. With ``min_words=None``, only the line count applies.

    Rewrites ``text``, and adds ``n_lines`` and ``n_lines_removed``. Occurrences are ordered by
    document id, then line number. Runs are evaluated on the original input and never span
    documents. A fingerprint covers ``gram_lines`` lines, which only affects performance.

    Lines are compared by a 64-bit hash after trimming whitespace. Blank lines are not compared,
    and are removed only from inside a run. Duplicate rows tie, so each gets the result a single
    row would. A null text stays null and, like an empty text, has zero lines.
    """
    if not 1 <= gram_lines <= min_lines:
        raise ValueError("gram_lines must be between 1 and min_lines")
    if min_words is not None and min_words < 1:
        raise ValueError("min_words must be positive")

    def compute_fingerprints(lines: Column) -> Column:
        winnowed = _winnow(lines, gram_lines, min_lines)
        return (
            F.concat(winnowed, _fingerprint_single_lines(lines, min_lines))
            if min_words
            else winnowed
        )

    word_threshold = min_words or 1
    fingerprints = let(_hash_lines(word_threshold), compute_fingerprints)
    positions = stored(docs.select(document_key(), F.inline(fingerprints)))
    matched = salted_join(
        positions, _find_duplicate_groups(positions, "fingerprint"), "fingerprint"
    )
    candidate_runs = matched.select(
        "key", F.inline(_expand_candidate_runs(F.col("around"), min_lines))
    )
    runs = stored(candidate_runs.distinct())

    location = F.struct("key", "first")
    with_origin = salted_join(
        runs,
        _find_duplicate_groups(runs, "run", F.min(location).alias("origin")),
        "run",
    )
    repeated_words = F.col("words") * (F.col("size") - 1)
    meets_threshold = (F.size("run") == min_lines) | (repeated_words >= word_threshold)
    duplicate_runs = with_origin.filter((location > F.col("origin")) & meets_threshold)
    removed_lines = duplicate_runs.select(
        "key", F.explode(F.sequence("first", "last")).alias("line")
    )
    per_document = removed_lines.groupBy("key").agg(
        F.collect_set("line").alias("lines")
    )
    return join_document_results(
        docs, per_document, lambda result: _build_line_removal_columns(result["lines"])
    )


def _split_lines() -> Column:
    return F.when(text_or_empty() != "", F.split(text_or_empty(), "\n")).otherwise(
        F.array()
    )


def _hash_lines(word_count_cap: int) -> Column:
    """Return the line number, hash and capped word count of each non-blank line."""

    def build_line_struct(line: Column, line_number: Column) -> Column:
        word_count = F.size(F.split(line, _WORD_BREAK_PATTERN, word_count_cap))
        fields = (
            line_number.alias("number"),
            F.xxhash64(line).alias("hash"),
            word_count.alias("words"),
        )
        return F.when(line != "", F.struct(*fields))

    trimmed = F.transform(
        _split_lines(), lambda line: F.btrim(line, F.lit(_WHITESPACE_CHARS))
    )
    return F.filter(
        F.transform(trimmed, build_line_struct), lambda line: line.isNotNull()
    )


def _winnow(lines: Column, gram_lines: int, min_lines: int) -> Column:
    """Return a text's fingerprints, each with the lines that a run containing it can cover."""
    max_offset = min_lines - gram_lines

    def select_fingerprints(gram_hashes: Column) -> Column:
        def window_argmin(start: Column) -> Column:
            window = F.slice(gram_hashes, start + 1, max_offset + 1)
            return start + F.array_position(window, F.array_min(window)).cast("int") - 1

        def build_fingerprint(index: Column) -> Column:
            first = F.greatest(index - max_offset, F.lit(0))
            context_lines = F.slice(lines, first + 1, index + min_lines - first)
            return F.struct(
                gram_hashes[index].alias("fingerprint"), context_lines.alias("around")
            )

        selected = F.array_distinct(
            F.transform(indices(F.size(gram_hashes) - max_offset), window_argmin)
        )
        return F.transform(selected, build_fingerprint)

    def hash_gram(start: Column) -> Column:
        return F.xxhash64(*[lines[start + i]["hash"] for i in range(gram_lines)])

    return let(
        F.transform(indices(F.size(lines) - gram_lines + 1), hash_gram),
        select_fingerprints,
    )


def _fingerprint_single_lines(lines: Column, min_lines: int) -> Column:
    """Return a fingerprint per line, with the up to ``min_lines - 1`` lines starting there."""

    def build_fingerprint(line: Column, index: Column) -> Column:
        context_lines = F.slice(lines, index + 1, min_lines - 1)
        return F.struct(
            line["hash"].alias("fingerprint"), context_lines.alias("around")
        )

    return F.transform(lines, build_fingerprint)


def _expand_candidate_runs(context_lines: Column, min_lines: int) -> Column:
    """Expand a winnowed fingerprint into runs of ``min_lines``, or a line into shorter runs."""

    def build_run(start: Column, length: Column) -> Column:
        word_counts = F.slice(context_lines["words"], start + 1, length)
        return F.struct(
            F.slice(context_lines["hash"], start + 1, length).alias("run"),
            context_lines[start]["number"].alias("first"),
            context_lines[start + length - 1]["number"].alias("last"),
            F.aggregate(word_counts, F.lit(0), lambda acc, x: acc + x).alias("words"),
        )

    size = F.size(context_lines)
    full_runs = F.transform(
        indices(size - min_lines + 1), lambda start: build_run(start, F.lit(min_lines))
    )
    short_runs = F.transform(indices(size), lambda last: build_run(F.lit(0), last + 1))
    return F.when(size < min_lines, short_runs).otherwise(full_runs)


def _find_duplicate_groups(
    df: DataFrame, column: str, *aggregates: Column
) -> DataFrame:
    groups = df.groupBy(column).agg(F.count("*").alias("size"), *aggregates)
    return stored(groups.filter(F.col("size") > 1))


def _build_line_removal_columns(removed_lines: Column) -> dict[str, Column]:
    def rebuild_text(lines: Column) -> Column:
        retained_indices = F.array_except(indices(F.size(lines)), removed_lines)
        return F.array_join(F.transform(retained_indices, lambda i: lines[i]), "\n")

    return {
        "text": F.when(removed_lines.isNull(), F.col("text")).otherwise(
            let(_split_lines(), rebuild_text)
        ),
        "n_lines": F.size(_split_lines()).cast("long"),
        "n_lines_removed": F.coalesce(F.array_size(removed_lines), F.lit(0)).cast(
            "long"
        ),
    }
