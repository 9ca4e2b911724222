"""Tests for PII redaction against reference regexes and counts. All personal data is synthetic."""

import hashlib
import math
import random
import re

from orderline.llm.queries import personal_data_findings
from orderline.llm.sanitising import RedactionPolicy, sanitise
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, with_conflicting_columns
from tests.support.compare import get_physical_plan, rows

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([ -]?[0-9])+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}


def is_valid(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    luhn_sum = sum(
        sum(divmod(digit * (1 + n % 2), 10)) for n, digit in enumerate(digits[::-1])
    )
    if pii_type == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def plain_findings(text):
    spans = sorted(
        (match.start(), type_index, f"{pii_type}:{match.start()}:{match.end()}")
        for type_index, (pii_type, pattern) in enumerate(PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(pii_type, match[0])
    )
    counts = [
        sum(type_index == span_type for _, span_type, _ in spans)
        for type_index in range(4)
    ]
    return (
        *counts,
        hashlib.sha256(",".join(span for *_, span in spans).encode()).hexdigest(),
    )


def test_pii_findings_match_reference_regexes(spark, folder):
    rng = random.Random(0)
    sample_values = [
        "a@b.invalid",
        "10.0.0.255",
        "256",
        "4111 1111 1111 1111",
        "+1 555 010 0199",
    ]
    fragments = [*"@.-+ _(1a😀\n", *sample_values]
    texts = [
        *["".join(rng.choices(fragments, k=12)) for _ in range(400)],
        *EDGE_CASE_TEXTS,
        "a@b.c_d@e.f 1.2.3.4.5.6.7.8 999.1.1.1.1 0001.2.3.004 " + "9" * 400 + ".1.1.1",
        "1 " * 50_000 + "x@" + "y." * 50_000 + "z",
    ]
    folder.write("documents", make_documents(spark, texts))
    findings_df = personal_data_findings(spark, folder.path)
    assert [row[1:6] for row in rows(findings_df)] == list(map(plain_findings, texts))
    assert "Python" not in get_physical_plan(findings_df)


def test_generalises_or_removes_identifying_terms(spark, as_at_scale):
    pii_texts = [
        f"Zyxwold {n} of Marwick wrote from zyxwold@post.invalid" for n in range(3)
    ]
    clean_texts = [f"Marlow {n} of Post wrote from home, invalid" for n in range(20)]
    overlapping_pii = "😀 call +4 111 111 111 111 111 or +1 (555) 010.0.1.99 now"
    texts = [*pii_texts, pii_texts[0], overlapping_pii, None, *clean_texts]
    documents_df = make_documents(spark, texts, [0, 1, 2, 0, *range(3, 25)])
    sanitised_df = sanitise(with_conflicting_columns(documents_df))
    assert rows(sanitised_df, "doc_id", "sanitised_text") == [
        *[(n, f"[REMOVED] {n} of mar* wrote from [EMAIL]") for n in (0, 0, 1, 2)],
        (3, "😀 call +[CARD] or [PHONE] now"),
        (4, None),
        *enumerate(clean_texts, 5),
    ]
    assert set(rows(sanitised_df, "edits", "text_id", "_salt")) == {("theirs",) * 3}


def test_unsafe_terms_match_brute_force_pmi(spark):
    rng = random.Random(1)
    policy = RedactionPolicy(max_disclosure=0.6, min_texts=2)
    texts = [
        " ".join(
            [f"w{entity_id}{rng.randrange(2)}", f"w{rng.randrange(90):02}", address]
        )
        for entity_id in rng.choices(range(9), k=120)
        for address in [
            f"10.0.0.{entity_id}" if rng.random() < 0.2 + entity_id / 10 else "none"
        ]
    ]
    tokenized = [text.split() for text in texts]

    def is_unsafe(term, entity):
        cooccurrences = [
            " ".join(tokens)
            for tokens in tokenized
            if term in tokens and entity in tokens
        ]
        term_count, entity_count = (
            sum(word in tokens for tokens in tokenized) for word in (term, entity)
        )
        pmi = math.log(len(tokenized) * len(cooccurrences) / term_count / entity_count)
        return len(set(cooccurrences)) >= 2 and pmi >= 0.6 * math.log(
            len(tokenized) / entity_count
        )

    expected = [
        [t for t in tokens[:2] if tokens[2] != "none" and is_unsafe(t, tokens[2])]
        for tokens in tokenized
    ]
    sanitised_rows = (
        sanitise(make_documents(spark, texts), policy).orderBy("doc_id").collect()
    )
    actual = [
        [row.text[s.start : s.end] for s in row.spans if s.kind == "term"]
        for row in sanitised_rows
    ]
    assert actual == expected
    assert 20 < sum(map(len, expected)) < 100


def test_empty_input_returns_no_rows(spark):
    assert rows(sanitise(make_documents(spark, []))) == []
