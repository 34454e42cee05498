import re

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from gravida.llm.licenses import Rule, read_rules, with_licenses
from gravida.llm.queries import license_labels
from tests.llm.corpus import (
    to_arrow_table,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
    read_rows,
    collect_results,
    sort_rows,
    write_data_folder,
)
from tests.support import get_physical_plan

RULES = read_rules()

BASE_LICENSES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Synthetic license notices mapped to their expected labels.
NOTICES = {
    "# GNU General Public\n# License, version 3 or later": ["gpl-3.0-or-later"],
    "GNU Lesser General Public License": ["lgpl"],
    "Licensed under CC BY-NC-SA 4.0. All rights reserved.": [
        "cc-by-nc-sa",
        "all-rights-reserved",
    ],
    "// SPDX-License-Identifier: Apache-2.0": ["apache-2.0"],
    "See https://creativecommons.org/licenses/by-nd/4.0/": ["cc-by-nd"],
    "This part is not licensed under the MIT License.": [],
    "MIT license or Apache license, then MIT license again": ["mit", "apache", "mit"],
    "Er kommt mit dem Zug. Submit license forms.": [],
    "émit license, mit licenseé": [],
    "/* SPDX-License-Identifier: GPL-2.0+ */": ["gpl-2.0-or-later"],
    "# SPDX-License-Identifier: BSD-3-Clause-Clear": ["bsd-3-clause-clear"],
    "<!--SPDX-License-Identifier: MIT-CMU-->": ["mit-cmu"],
    "SPDX-License-Identifier: Apache-2.0 OR MIT\nand more": ["apache-2.0", "mit"],
    "é SPDX-License-Identifier: (GPL-2.0-only WITH Linux-syscall-note) AND ISC.": [
        "gpl-2.0",
        "linux-syscall-note",
        "isc",
    ],
    "or SPDX alone": [],
    "GNU Lesser General Public License version 2.1 or later": ["lgpl-2.1-or-later"],
    "Distributed under the LGPL v3.": ["lgpl-3.0"],
    "AGPLv3 or (at your option) any later version": ["agpl-3.0-or-later"],
    "GNU Free Documentation License, Version 1.3 or any later version": [
        "gfdl-1.3-or-later"
    ],
    "Licensed under the Apache License, Version 2.0": ["apache-2.0"],
    "Covered by the Mozilla Public License 2.0.": ["mpl-2.0"],
    "Eclipse Public License v2.0": ["epl-2.0"],
    "Uses the BSD 3-Clause License.": ["bsd-3-clause"],
    "Boost Software License - Version 1.0": ["bsl-1.0"],
    "Alle Rechte vorbehalten": ["all-rights-reserved"],
}


def tokenize(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def parse_spdx_tags(text):
    """Yield a detection for each license in each SPDX tag, parsing it token by token."""
    for tag in re.finditer("SPDX-License-Identifier:(.*)", text):
        for index, token in enumerate(re.finditer(r"\w+([.-]\w+)*\+?", tag[1])):
            if index % 2 == 0:
                start = len(tokenize(text[: tag.start(1) + token.start()]))
                label = token[0].lower().removesuffix("-only").replace("+", "-or-later")
                yield start, start + len(tokenize(token[0])), -1, Rule(
                    label, (), "", 5, 1.0
                )


def reference_detect_licenses(text):
    """Match every rule at every word with no keyword prefilter, then resolve overlaps pairwise."""
    words = tokenize(text)
    candidates = [
        (start, start + len(match[0].split()), rule_index, rule)
        for start in range(len(words))
        for rule_index, rule in enumerate(RULES)
        if (match := re.match(f"(?:{rule.pattern}) ", " ".join(words[start:]) + " "))
    ]
    candidates = sorted(
        [*candidates, *parse_spdx_tags(text)], key=lambda detection: detection[:3]
    )

    def suppresses(other, current):
        if other[3].priority != current[3].priority:
            return (
                other[3].priority > current[3].priority
                and other[0] < current[1]
                and current[0] < other[1]
            )
        return (
            other[2] < current[2]
            if other[:2] == current[:2]
            else other[0] <= current[0] and current[1] <= other[1]
        )

    resolved = [
        current
        for current in candidates
        if not any(suppresses(other, current) for other in candidates)
    ]
    return [
        (rule.label, rule.confidence, start, end)
        for start, end, _, rule in resolved
        if rule.label
    ]


@pytest.fixture(scope="module")
def examples():
    """Generate (rule, matching phrase) pairs for every rule."""
    pairs = []
    strategies = [
        st.from_regex(re.compile(rule.pattern, re.ASCII), fullmatch=True)
        for rule in RULES
    ]

    @settings(
        max_examples=12,
        derandomize=True,
        deadline=None,
        suppress_health_check=list(HealthCheck),
    )
    @given(st.tuples(*strategies))
    def collect_examples(phrases):
        pairs.extend(zip(RULES, phrases))

    collect_examples()
    return pairs


def test_keyword_prefilter_has_no_false_negatives(examples):
    assert len({rule.pattern for rule in RULES}) == len(RULES) > 200 and examples
    assert [
        text for rule, text in examples if not set(rule.keywords) & set(text.split())
    ] == []


def test_detections_match_brute_force(spark, examples):
    phrases = [text for _, text in examples[-2 * len(RULES) :]]
    texts = [" ".join(phrases[start::97]) for start in range(97)] + list(NOTICES)
    result_df = with_licenses(make_documents_df(spark, enumerate(texts)).repartition(2))
    assert "Python" not in get_physical_plan(result_df)
    for text, detections in collect_results(result_df, "text detections"):
        assert [
            tuple(detection.values()) for detection in detections
        ] == reference_detect_licenses(text)
        assert (
            text not in NOTICES
            or [detection["label"] for detection in detections] == NOTICES[text]
        )


def test_detects_base_phrases_in_sample_and_edge_case_rows(spark, sample, tmp_path):
    rows = read_rows(sample, "documents", "doc_id text") + make_edge_case_rows(
        "CC-BY cc_by cc cc by"
    )
    rows += [
        (-100, generate_text(1, 50_000) + " MIT License" * 5_000),
        *enumerate(NOTICES, 10**6),
    ]
    expected = []
    for doc_id, text in rows:
        words = tokenize(text)
        matches = [
            (start, label)
            for phrase, label in BASE_LICENSES.items()
            for phrase_words in [phrase.split()]
            for start in range(len(words))
            if words[start : start + len(phrase_words)] == phrase_words
        ]
        starts = [start for start, _ in matches]
        labels = sorted({label for _, label in matches})
        start_bounds = min(starts, default=None), max(starts, default=None)
        expected.append(
            (doc_id, len(words), len(matches), *start_bounds, ",".join(labels))
        )
    actual = license_labels(
        spark, write_data_folder(tmp_path, documents=to_arrow_table(rows))
    ).collect()
    assert sort_rows(row[:6] for row in actual) == sort_rows(expected)
    for row in actual:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.labels or row.score == 0)


def test_handles_empty_input(spark):
    assert with_licenses(make_documents_df(spark, [])).count() == 0
