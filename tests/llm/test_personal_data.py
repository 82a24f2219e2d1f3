"""Check PII detection against a Python regex baseline. All names, numbers and keys are synthetic."""

import hashlib
import random
import re

import numpy as np

from shelfwise.llm import queries
from shelfwise.llm.personal_data.label_model import estimate_reliabilities
from shelfwise.llm.personal_data.spans import (
    find_personal_data,
    fit_classifier,
    redact_personal_data,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_edge_case_documents
from tests.support import rows


def extract_digits(span):
    return [int(char) for char in re.findall("[0-9]", span)]


def is_card(span):
    luhn_terms = [
        digit * (1 + i % 2) for i, digit in enumerate(reversed(extract_digits(span)))
    ]
    return (
        13 <= len(luhn_terms) <= 19
        and sum(sum(divmod(value, 10)) for value in luhn_terms) % 10 == 0
    )


PII_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (r"[0-9]+(\.[0-9]+){3}", lambda span: max(map(int, span.split("."))) <= 255),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda span: 9 <= len(extract_digits(span)) <= 15,
    ),
}


def find_baseline_spans(text):
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PII_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def test_base_spans_match_regex_baseline(spark):
    rng = random.Random(5)
    parts = [
        *"0123..--  @+_(é🙂\n",
        "a@b.c",
        "255.",
        "256.",
        "00.",
        "1.2.",
        "4111 1111 ",
        "+1 555 ",
    ]
    parts.append("4111111111111111")
    texts = ["".join(rng.choices(parts, k=rng.randrange(40))) for _ in range(2_000)]
    actual = rows(find_personal_data(documents(spark, texts, 3)))
    assert [[span[:3] for span in spans if span.base] for _, spans in actual] == [
        find_baseline_spans(text) for text in texts
    ]
    assert {span.kind for _, spans in actual for span in spans} >= set(PII_RULES)


def test_query_counts_and_hashes_base_spans(spark, folders):
    expected = []
    for doc_id, text, *_ in rows(
        spark.read.parquet(f"{folders['small']}/documents.parquet")
    ):
        spans = find_baseline_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = (sum(span[0] == kind for span in spans) for kind in PII_RULES)
        expected.append(
            (doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest())
        )
    actual = rows(queries.personal_data_spans(spark, folders["small"]))
    assert [row[:-1] for row in actual] == expected
    assert set(re.findall("[a-z_]+", "".join(row[-1] for row in actual))) == {
        *PII_RULES,
        "secret",
    }


def test_classifier_adds_spans_by_pattern_gazetteer_and_context(spark):
    cases = {
        "Dear Mary Quillfeather, hello": "Dear [NAME], hello",
        "I met John Quillfeather there": "I met [NAME] there",
        "she lives at 12 Larkspur Street now": "she lives at [ADDRESS] now",
        "my SSN is 219-09-9999.": "my SSN is [NATIONAL_ID].",
        "call (212) 555-0147 today": "call [LOCAL_PHONE] today",
        "call +1 (212) 555-0147 today": "call [PHONE] today",
        "born on 1984-03-07": "born on [BIRTH_DATE]",
        "IBAN DE89 3704 0044 0532 0130 00": "IBAN [ACCOUNT]",
        'é🙂 token = "9f8e7d6c5b4a39281706f5e4d3c2b1a0"': 'é🙂 token = "[SECRET]"',
        "root@10.0.0.1 and 10.0.0.2": "[EMAIL] and [IP]",
    }
    non_pii_texts = [
        "printed on 1984-03-07",
        "commit 9f8e7d6c5b4a39281706f5e4d3c2b1a0",
        "the General Public License",
        "Salt Road is a novel",
        "order 5550123987",
        "000-00-0000 and 999.1.1.1",
    ]
    docs = documents(spark, [*cases, *non_pii_texts])
    for classifier in (None, fit_classifier(docs.limit(0))):
        actual = rows(redact_personal_data(docs, classifier))
        assert [text for _, text in actual] == [*cases.values(), *non_pii_texts]


def test_name_like_field_label_still_counts_as_context(spark):
    cases = {
        "Account Number: 40012398": "Account Number: [ACCOUNT]",
        "Passport Number: 503918274": "Passport Number: [ACCOUNT]",
        "é🙂 Birth Date: 1984-03-07": "é🙂 Birth Date: [BIRTH_DATE]",
        "Birth Date (Old Style): 1984-03-07": "Birth Date (Old Style): [BIRTH_DATE]",
    }
    non_pii_texts = ["Print Date: 1984-03-07", f"Birth Date{' ' * 48}1984-03-07"]
    docs = documents(spark, [*cases, *non_pii_texts])
    for classifier in (None, fit_classifier(docs.limit(0))):
        actual = rows(redact_personal_data(docs, classifier))
        assert [text for _, text in actual] == [*cases.values(), *non_pii_texts]


def test_reliabilities_are_recovered_without_labels():
    rng = np.random.default_rng(0)
    true_labels = rng.choice([-1, 1], (50_000, 1))
    reliabilities = [0.95, 0.8, 0.7, 0.6]
    votes = np.where(rng.random((50_000, 4)) < reliabilities, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.6
    actual = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(actual, reliabilities, atol=0.02)


def test_handles_long_matches_and_high_match_counts(spark):
    texts = ["1" * 300_000, "1 " * 150_000, "a" * 300_000 + "@", "a@b" + ".c" * 100_000]
    actual = rows(redact_personal_data(documents(spark, [*texts, "é a@b.c " * 20_000])))
    assert [text for _, text in actual] == [
        *texts[:3],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_edge_case_rows(spark):
    pii_rows = [
        (None, "x a@b.c"),
        (None, "a@b.c"),
        (9, "a@b.c y"),
        (9, "a@b.c y"),
        (9, "zz a@b.c"),
    ]
    docs = make_edge_case_documents(spark, [*EDGE_CASE_ROWS, *pii_rows])
    redacted = [(doc_id, text.replace("a@b.c", "[EMAIL]")) for doc_id, text in pii_rows]
    assert rows(redact_personal_data(docs)) == rows(
        make_edge_case_documents(spark, [*EDGE_CASE_ROWS, *redacted])
    )
    span_counts = sorted(len(row.spans) for row in find_personal_data(docs).collect())
    assert span_counts == [0] * len(EDGE_CASE_ROWS) + [1] * len(pii_rows)


def test_empty_input(empty):
    assert find_personal_data(empty).isEmpty()
