"""License detection using an ordered list of signature rules.

Text is normalized to words so that comment markers, line breaks and punctuation are ignored.
A single set intersection finds the keywords in the text, and only rules with a matching keyword
are evaluated. When detections overlap, the higher priority wins; at equal priority, the one that
contains the other wins. So "GNU General Public License version 3 or later" is one detection, not
three.

SPDX tags are parsed before punctuation is stripped, since "GPL-2.0+" and "MIT-CMU" depend on it.

Only column expressions are used, with no shuffle. The rules are in ``license_rules.txt``.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gravida.llm.documents import text_or_empty, with_struct_fields
from gravida.llm.expressions import count_below, let

SEPARATOR_PATTERN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The marker is a separator character, so it never appears inside a word.
_MARKER = "#"

# Matches what precedes an SPDX identifier: the tag itself, or an operator after the previous one.
_SPDX_PREFIX_PATTERN = (
    r"spdx-license-identifier:[ \t(]*+|\G(?!\A)[ \t)]++(?:or|and|with)[ \t(]++"
)
SPDX_LICENSE_PATTERN = rf"({_SPDX_PREFIX_PATTERN})([a-z0-9](?:[a-z0-9.-]*[a-z0-9])?\+?)"
SPDX_TAG_PRIORITY = 5


@dataclass(frozen=True)
class Rule:
    """A whole-word regular expression, evaluated only if one of its keywords is present.

    A rule without a label produces no detections and only suppresses other matches.
    """

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    priority: int
    confidence: float


def _make_phrase_rule(label: str, phrase: str) -> Rule:
    return Rule(label, (phrase.split()[0],), phrase, priority=0, confidence=0.0)


BASE_PHRASES = (
    _make_phrase_rule("gpl", "gnu general public license"),
    _make_phrase_rule("apache", "apache license"),
    _make_phrase_rule("cc-by", "cc by"),
    _make_phrase_rule("mit", "mit license"),
)


def read_rules(text: str | None = None) -> list[Rule]:
    """Parse rules in the ``license_rules.txt`` format, defaulting to the bundled file."""
    if text is None:
        text = (resources.files(__package__) / "license_rules.txt").read_text(
            encoding="utf-8"
        )
    rules = []
    for section in text.split("\n[")[1:]:
        header, *lines = [
            line for line in section.splitlines() if line and line[0] != "#"
        ]
        priority, confidence = header.rstrip("]").split()
        for label, keywords, pattern in (line.split(maxsplit=2) for line in lines):
            label = None if label == "-" else label
            keywords = tuple(keywords.split(","))
            rules.append(
                Rule(label, keywords, pattern, int(priority), float(confidence))
            )
    return rules


def with_licenses(
    docs: DataFrame,
    *,
    rules: Sequence[Rule] | None = None,
    base: Sequence[Rule] = BASE_PHRASES,
) -> DataFrame:
    """Add ``n_words``, the unsuppressed ``detections``, and all ``mentions`` of the base phrases.

    Both arrays are in text order and hold ``label``, ``confidence`` and the zero-based word span
    from ``start`` to ``end`` (exclusive). Mentions are never suppressed. Only A-Z are lowercased,
    and only ASCII characters separate words. If detections have the same span and priority, the
    earlier rule wins. Each identifier in an SPDX tag is reported under its own name, whether or
    not a rule covers it. Null and empty texts yield zero words and empty arrays.
    """
    rules = read_rules() if rules is None else rules
    keywords = sorted(
        {keyword for rule in (*rules, *base) for keyword in rule.keywords}
    )
    keywords.append("spdx")

    def scan(normalized: Column, words: Column, keyword_hits: Column) -> Column:
        tags = F.when(
            F.array_contains(keyword_hits, "spdx"), _extract_spdx_tags(lowered)
        ).otherwise(F.array())

        def find_matches(rules: Sequence[Rule], *extra_matches: Column) -> Column:
            matches = F.sort_array(
                F.concat(_matches(normalized, keyword_hits, rules), *extra_matches)
            )
            return F.when(F.size(keyword_hits) > 0, matches).otherwise(F.array())

        return F.struct(
            (F.size(words) - 2).cast("long").alias("n_words"),
            _select_output_fields(
                let(find_matches(rules, tags), _suppress_overlaps)
            ).alias("detections"),
            _select_output_fields(find_matches(base)).alias("mentions"),
        )

    def tokenize_and_scan(normalized: Column) -> Column:
        def match_keywords_and_scan(words: Column) -> Column:
            keyword_hits = F.array_intersect(
                words, _array_literal(keywords, "array<string>")
            )
            return let(
                keyword_hits, lambda keyword_hits: scan(normalized, words, keyword_hits)
            )

        return let(F.split(normalized, " "), match_keywords_and_scan)

    # Each word gets one space on either side, so splitting leaves an empty string at both ends.
    lowered = F.concat(
        F.lit(" "), F.translate(text_or_empty(), _UPPER, _UPPER.lower()), F.lit(" ")
    )
    normalized = F.regexp_replace(lowered, SEPARATOR_PATTERN, " ")
    return with_struct_fields(
        docs, let(normalized, tokenize_and_scan), "n_words", "detections", "mentions"
    )


def _array_literal(value: list, data_type: str) -> Column:
    """Encode a long list as a single literal to keep the query plan small."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _matches(normalized: Column, keyword_hits: Column, rules: Sequence[Rule]) -> Column:
    """Return all matches of the rules that have a keyword in the text. Matches may overlap."""
    rule_table = _array_literal(
        [
            asdict(rule) | {"pattern": f" (?=({rule.pattern}) )", "turn": i}
            for i, rule in enumerate(rules)
        ],
        "array<struct<label: string, keywords: array<string>, pattern: string, priority: int, "
        "confidence: double, turn: int>>",
    )

    def find_start_offsets(rule: Column) -> Column:
        marked = F.split(
            F.regexp_replace(normalized, rule["pattern"], F.lit(f" {_MARKER}")), " "
        )
        offsets = F.transform(
            marked, lambda word, i: F.when(word.startswith(_MARKER), i - 1)
        )
        return F.filter(offsets, lambda offset: offset.isNotNull())

    def apply_rule(rule: Column) -> Column:
        def build_match(phrase: Column, start: Column) -> Column:
            end = start + F.size(F.split(phrase, " "))
            metadata = [
                rule[name].alias(name)
                for name in ("turn", "priority", "label", "confidence")
            ]
            return F.struct(start.alias("start"), end.alias("end"), *metadata)

        def locate_phrases(phrases: Column) -> Column:
            matches = F.zip_with(phrases, find_start_offsets(rule), build_match)
            return F.when(F.size(phrases) > 0, matches).otherwise(F.array())

        return let(F.regexp_extract_all(normalized, rule["pattern"], 1), locate_phrases)

    active_rules = F.filter(
        rule_table, lambda rule: F.arrays_overlap(rule["keywords"], keyword_hits)
    )
    return F.flatten(F.transform(active_rules, apply_rule))


def _extract_spdx_tags(lowered: Column) -> Column:
    """Return every license named in an SPDX tag, with the same schema as ``_matches``."""

    def build_match(identifier: Column, start: Column) -> Column:
        label = F.regexp_replace(
            F.regexp_replace(identifier, "-only$", ""), r"\+$", "-or-later"
        )
        return F.struct(
            start.alias("start"),
            (start + F.size(F.split(identifier, "[.-]+"))).alias("end"),
            F.lit(-1).alias("turn"),
            F.lit(SPDX_TAG_PRIORITY).alias("priority"),
            label.alias("label"),
            F.lit(1.0).alias("confidence"),
        )

    # The text is already lowercased, so an uppercase letter can mark where each identifier starts.
    marked = F.regexp_replace(lowered, SPDX_LICENSE_PATTERN, "$1X$2")
    words = F.split(marked, f"[{SEPARATOR_PATTERN.removesuffix('+')}&&[^X]]+")
    offsets = F.transform(words, lambda word, i: F.when(word.startswith("X"), i - 1))
    identifiers = F.regexp_extract_all(lowered, F.lit(SPDX_LICENSE_PATTERN), 2)
    return F.zip_with(
        identifiers, F.filter(offsets, lambda offset: offset.isNotNull()), build_match
    )


def _suppress_overlaps(found: Column) -> Column:
    """Drop unlabeled and outranked matches, comparing only those close enough to overlap."""

    def suppresses(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (match["start"] < other["end"])
        contains = (other["start"] <= match["start"]) & (match["end"] <= other["end"])
        is_longer = other["end"] - other["start"] > match["end"] - match["start"]
        wins_tiebreak = contains & (is_longer | (other["turn"] < match["turn"]))
        priority_diff = other["priority"] - match["priority"]
        return F.when(priority_diff == 0, wins_tiebreak).otherwise(
            overlaps & (priority_diff > 0)
        )

    def filter_matches(starts: Column, max_length: Column) -> Column:
        def should_keep(match: Column) -> Column:
            first, end = (
                count_below(starts, pos)
                for pos in (match["start"] - max_length, match["end"])
            )
            nearby = let(first, lambda first: F.slice(found, first + 1, end - first))
            return match["label"].isNotNull() & ~F.exists(
                nearby, lambda other: suppresses(other, match)
            )

        return F.filter(found, should_keep)

    max_length = F.array_max(
        F.transform(found, lambda match: match["end"] - match["start"])
    )
    return let(
        found["start"],
        lambda starts: let(
            max_length, lambda max_length: filter_matches(starts, max_length)
        ),
    )


def _select_output_fields(found: Column) -> Column:
    fields = ("label", "confidence", "start", "end")
    return F.transform(
        found, lambda match: F.struct(*[match[name].alias(name) for name in fields])
    )
