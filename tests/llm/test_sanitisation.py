"""Tests for PII detection and redaction. All names, addresses and numbers are fictitious."""

import hashlib
import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from tagflow.llm.personal_data import find_pii_spans
from tagflow.llm.reports import personal_data_spans
from tagflow.llm.sanitisation import RedactionPolicy, sanitise
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_native,
    collect_by_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_table, collect_rows


def extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def is_card(match: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(extract_digits(match)))
    )
    return 14 <= len(extract_digits(match)) <= 19 and luhn_sum % 10 == 0


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 10 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str | None) -> list[tuple[str, int, int]]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def spans_to_tuples(spans: list[dict]) -> list[tuple]:
    return [(span["kind"], span["start"], span["end"]) for span in spans]


def test_pii_spans_match_reference_regexes(spark):
    rng = random.Random(0)
    fragments = [
        *"a@.-+ (1😀\n_",
        "a@b.c",
        "10.0.0.1",
        "256",
        "0000000000255",
        "9" * 12,
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(3_000)),
    ]
    for row in collect_rows(
        make_documents_df(spark, texts).withColumn(
            "spans", find_pii_spans(F.col("text"))
        )
    ):
        assert spans_to_tuples(row["spans"]) == reference_spans(row["text"])


def test_identifying_terms_are_generalised_or_redacted(spark):
    cases = {
        "Ask Quixley at the Marlowick mill: qx@example.com": "Ask [REDACTED] at the mar* mill: [EMAIL]",
        "\ufeff😀 QX@example.com, quixley of marlowick": "\ufeff😀 [EMAIL], [REDACTED] of mar*",
        "Zebedee is at the mill, 10.0.0.1": "Zebedee is at the mill, [IP]",
        "ask +3056 930902 5904 of Blue Fever": "ask [PHONE] of [LISTED]",
        "Quixley": "Quixley",
        **{
            f"ask at the market mill of town {n}": f"ask at the market mill of town {n}"
            for n in range(400)
        },
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    texts = [
        *cases,
        (2, "Zebedee is at the mill, 10.0.0.1"),
        (None, "ask +3056 930902 5904 of Blue Fever"),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, texts), "spans", "row", "term"
    ).withColumn("original", F.col("text"))
    result = sanitise(docs, RedactionPolicy(listed=("blue fever",)))
    assert_native(result)
    rows = collect_rows(result)
    assert len(rows) == len(texts) and all(
        row["text"] == cases[row["original"]] for row in rows
    )
    first_row = next(row for row in rows if row["doc_id"] == 0)
    assert spans_to_tuples(first_row["spans"]) == [
        ("term", 4, 11),
        ("term", 19, 28),
        ("email", 35, 49),
    ]


def test_identifying_term_is_redacted_at_any_distance_from_entity(spark):
    body = "the mill is open " * 300
    pii_texts = [f"Quixley {body}qx@example.com", f"qx@example.com {body}Quixley"]
    result = collect_by_id(
        sanitise(
            make_documents_df(
                spark, [*pii_texts, *(f"the mill is open {n}" for n in range(50))]
            )
        )
    )
    assert [result[n]["text"] for n in (0, 1)] == [
        f"[REDACTED] {body}[EMAIL]",
        f"[EMAIL] {body}[REDACTED]",
    ]


def test_replaced_terms_match_brute_force(spark):
    rng = random.Random(0)
    contact_details = [
        f"u{n}@example.com" + f" 10.0.0.{n}" * (n % 2) for n in range(40)
    ]
    texts = [
        " ".join(generate_words(rng, 80, 4_000) + rng.sample(contact_details, n % 3))
        for n in range(200)
    ]
    texts += texts[:20] + [f"{texts[1]} v{n}" for n in range(30)]
    terms = {text: set(re.findall(r"\w+", text)) for text in texts}
    entities = {
        text: {text[start:end] for _, start, end in reference_spans(text)}
        for text in texts
    }
    doc_frequencies = Counter(term for text in texts for term in terms[text])

    def identifies_entity(term: str, entity: str) -> bool:
        entity_texts = [text for text in texts if entity in entities[text]]
        cooccurrences = [text for text in entity_texts if term in terms[text]]
        information_content = math.log(len(texts) / len(entity_texts))
        return (
            len(set(cooccurrences)) > 1
            and 1
            + math.log(len(cooccurrences) / doc_frequencies[term]) / information_content
            > 0.9
        )

    result = collect_by_id(sanitise(make_documents_df(spark, texts)))
    for doc_id, text in enumerate(texts):
        expected = [
            ("term", *match.span())
            for match in re.finditer(r"[vw][0-9]+", text)
            if any(identifies_entity(match[0], entity) for entity in entities[text])
        ]
        assert [
            span
            for span in spans_to_tuples(result[doc_id]["spans"])
            if span[0] == "term"
        ] == expected


def test_handles_long_character_runs_and_many_pii_matches(spark):
    long_runs = f"{'a' * 300_000} @ {'1' * 300_000} x@{'y.' * 50_000}z"
    result = collect_by_id(
        sanitise(
            make_documents_df(
                spark,
                [long_runs, "".join(f"é u{n}@example.com " for n in range(5_000))],
            )
        )
    )
    assert (
        result[0]["text"].endswith("1 [EMAIL]")
        and result[1]["text"] == "é [EMAIL] " * 5_000
    )


def test_empty_table(spark):
    result = sanitise(make_documents_df(spark, []))
    assert result.isEmpty() and result.columns == ["doc_id", "text", "spans"]


def test_report_on_sample_data(spark, sample):
    result = collect_by_id(personal_data_spans(spark, sample))
    for doc in read_table(sample, "documents"):
        row, spans = result[doc["doc_id"]], reference_spans(doc["text"])
        formatted_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row["base_sha256"]
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert all(
            row[f"n_{kind}"] == sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("term")
        ] == formatted_spans
        assert spans or not row["spans"]
