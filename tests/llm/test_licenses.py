"""Test license template automata against regular expressions. The notices are synthetic."""

import re
from itertools import product

import pytest

from orderline.llm.automata import Automaton
from orderline.llm.licenses import scan_licenses
from orderline.llm.queries import license_findings
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import rows

ISC_LICENSE_TEXT = """Permission to use, copy, modify, and distribute this software for any purpose with or
    without fee is hereby granted, provided that the above copyright notice and this permission
    notice appear in all copies."""

LICENSE_NAMES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}


@pytest.mark.parametrize(
    ("markup", "pattern"),
    [
        ("A [b [c] a] b", "a(bc?a)?b"),
        ("a {any:1-3} b", "a.{1,3}b"),
        ("[a] {b|c a} {any:0-1} c [c]", "a?(b|ca).?cc?"),
        ("a [{x:2-2} | b] a", "a(..|b)?a"),
    ],
)
def test_automaton_matches_equivalent_regex(markup, pattern):
    automaton = Automaton(markup)
    for words in product("abc", repeat=6):
        lengths = [n for n in range(7) if re.fullmatch(pattern, "".join(words[:n]))]
        assert automaton.longest_match(words) == max(lengths, default=0)


@pytest.mark.parametrize("markup", ["a [b", "a ]", "a {b]", "[a]", "{any:1-2} a", ""])
def test_invalid_markup_raises_value_error(markup):
    with pytest.raises(ValueError, match="template"):
        Automaton(markup)


def test_required_text_must_match_but_marked_regions_may_vary(spark):
    expected = {
        ISC_LICENSE_TEXT: {"isc"},
        "/* " + ISC_LICENSE_TEXT.upper().replace("AND D", "and/or\n * d"): {"isc"},
        ISC_LICENSE_TEXT.replace("is hereby", "is not hereby"): set(),
        "Copyright (c) 2031 Invented Ltd. All rights reserved.": {
            "all-rights-reserved"
        },
        "Licensed under the Apache License, Version 2.0": {"apache", "apache-2.0"},
        "Licensed under the Apache License, Version 1.1": {"apache"},
        "Released under CC BY-NC-SA 4.0": {"cc-by", "cc-by-nc-sa-4.0"},
    }
    scanned = scan_licenses(
        with_conflicting_columns(make_documents(spark, list(expected)))
    ).collect()
    assert {
        r.text: {match.label for match in r.license_matches} for r in scanned
    } == expected
    assert [(match.start, match.end) for match in scanned[3].license_matches] == [
        (0, 8)
    ]


def test_mentions_match_naive_search_on_edge_case_long_and_duplicate_texts(
    spark, folder
):
    texts = [
        *EDGE_CASE_TEXTS,
        *["ends with MIT", "License starts"] * 2,
        "cc cc_BY cc by MİT license, xmit license, mit-LICENSE",
        f"GNU general\npublic license {generate_text(1, 50_000)} apache license",
    ]

    def summarize_mentions(text):
        words = re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )
        matches = [
            (start, label)
            for start, (name, label) in product(
                range(len(words)), LICENSE_NAMES.items()
            )
            if words[start : start + len(name.split())] == name.encode().split()
        ]
        starts = [start for start, _ in matches] or [None]
        labels = {label for _, label in matches}
        return len(words), len(matches), starts[0], starts[-1], ",".join(sorted(labels))

    folder.write("documents", make_documents(spark, texts))
    findings = rows(license_findings(spark, folder.path))
    assert [row[1:6] for row in findings] == list(map(summarize_mentions, texts))
    assert rows(scan_licenses(make_documents(spark, []))) == []
