"""Tests for PII detection and redaction. All addresses and numbers are fake or published test values."""

import hashlib
import random
import re

from featurefuse.llm import pii, queries, recipe
from tests.comparison import assert_rows_equal, collect_rows
from tests.llm.samples import EDGE_CASE_ROWS

SAMPLE_CARD_NUMBER = "4111 1111 1111 1111"
SAMPLE_IBAN = "GB82 WEST 1234 5698 7654 32"


def extract_digits(match):
    return [int(digit) for digit in re.findall("[0-9]", match)]


def is_card_number(match):
    reversed_digits = extract_digits(match)[::-1]
    luhn_sum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 14 <= len(reversed_digits) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card_number),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def find_reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def find_pii_spans(documents, texts):
    return [
        spans for *_, spans in sorted(collect_rows(pii.detect_pii(documents(texts))))
    ]


def test_base_spans_match_reference_patterns(documents):
    parts = [
        *"  ..--++@@(a1é😀\n",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "b@c.de",
        "+12345678901",
        SAMPLE_CARD_NUMBER,
    ]
    rng = random.Random(1)
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)]
    texts += ["a@b.c_d@e.f", "0000000000001.2.3.4", "99999999999.1.2.3", "300.1.2.3.4"]
    actual = [
        [(span["kind"], span["start"], span["end"]) for span in spans if span["base"]]
        for spans in find_pii_spans(documents, texts)
    ]
    assert actual == [find_reference_spans(text) for text in texts]
    assert {kind for spans in actual for kind, *_ in spans} == set(REFERENCE_RULES)


def test_checksums_validate_matches_and_context_words_adjust_scores(documents):
    expected = {
        SAMPLE_IBAN: [("iban", 0.8)],
        "Account DE89370400440532013000.": [("iban", 1.0)],
        SAMPLE_IBAN.replace("82", "83"): [],
        SAMPLE_CARD_NUMBER: [("card", 0.7)],
        f"{SAMPLE_CARD_NUMBER} is my VISA": [("card", 1.0)],
        f"visa{' ' * 50}{SAMPLE_CARD_NUMBER}": [("card", 0.7)],
        f"order {SAMPLE_CARD_NUMBER}": [("card", 0.4)],
        SAMPLE_CARD_NUMBER[:-1] + "2": [],
        "123-45-6789": [],
        "SSN: 123-45-6789": [("ssn", 0.7)],
        "SSN: 666-45-6789": [],
        "routing 011000015": [("routing_number", 0.6)],
        "routing 011000016": [],
        "+1 (415) 555-0100": [("phone", 0.7)],
        "Téléphone (415) 555-0100": [("national_phone", 0.8)],
    }
    actual = find_pii_spans(documents, list(expected))
    assert [[(s["kind"], s["score"]) for s in spans] for spans in actual] == list(
        expected.values()
    )


def test_redaction_replaces_only_pii_spans(documents):
    expected = {
        "😀 a@b.org\ufeff and 10.0.0.1.": "😀 <EMAIL>\ufeff and <IP>.",
        "root@10.0.0.1 logs in": "<EMAIL> logs in",
        f"+1 (415) 555-0100 {SAMPLE_CARD_NUMBER.replace(' ', '')}": "+1 <NATIONAL_PHONE> <FORMATTED_CARD>",
        "Licensed under version 4.0.\n": "Licensed under version 4.0.\n",
        "": "",
        None: None,
    }
    assert_rows_equal(
        pii.redact_pii(documents(list(expected))), enumerate(expected.values())
    )


def test_redaction_handles_long_runs_and_many_spans_without_truncation(documents):
    runs = ["1" * 300_000, "1 " * 150_000, "a" * 300_000, "+1" + " " * 300_000]
    redacted_df = pii.redact_pii(
        documents([*runs, "x@y" + ".z" * 10**5, "é a@b.c " * 50_000])
    )
    assert_rows_equal(redacted_df, enumerate([*runs, "<EMAIL>", "é <EMAIL> " * 50_000]))


def test_edge_case_rows_pass_through(odd_documents, no_documents):
    result_df = pii.detect_pii(odd_documents)
    assert result_df.columns == odd_documents.columns
    assert_rows_equal(
        result_df.select("doc_id", "spans"), [(row[0], []) for row in EDGE_CASE_ROWS]
    )
    assert_rows_equal(pii.redact_pii(odd_documents), collect_rows(odd_documents))
    assert pii.detect_pii(no_documents).isEmpty()


def test_query_hashes_base_spans_without_python_udfs(spark, data_dir):
    def summarize_spans(doc_id, text):
        spans = find_reference_spans(text)
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_RULES]
        return doc_id, *counts, hashlib.sha256(serialized.encode()).hexdigest()

    result_df = queries.pii_spans(spark, data_dir)
    texts = collect_rows(
        recipe.read_documents(spark, data_dir).select("doc_id", "text")
    )
    assert_rows_equal(
        result_df.drop("spans", "top_score"), [summarize_spans(*row) for row in texts]
    )
    all_spans = dict(collect_rows(result_df.select("doc_id", "spans")))
    for doc_id, text in texts:
        matches = re.findall(r"(\w+):(\d+):(\d+)", all_spans[doc_id])
        spans = [(kind, int(start), int(end)) for kind, start, end in matches]
        assert [
            span for span in spans if span[0] in REFERENCE_RULES
        ] == find_reference_spans(text)
        assert [span[1] for span in spans] == sorted(span[1] for span in spans)
    assert not re.search(
        "Python|Pandas|Arrow", result_df._jdf.queryExecution().toString()
    )
