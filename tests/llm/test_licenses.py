"""Tests for license detection. All files are synthetic."""

import math
import random
import re
import textwrap
from collections import Counter

import pytest

from tagflow.llm.license_templates import TEMPLATES
from tagflow.llm.licenses import scan_licenses
from tests.llm.support import collect_by_id, generate_words, with_conflicting_columns
from tests.support import collect_sorted_tuples


def files(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, path string, text string")
    return with_conflicting_columns(df, "license", "file", "folder", "match")


def make_license_header(license_id: str) -> str:
    return textwrap.indent(
        textwrap.fill(next(text for name, text in TEMPLATES if name == license_id)),
        "# ",
    )


def test_in_file_notice_takes_precedence_over_nearest_license_file(spark):
    long_text = " ".join(generate_words(random.Random(0), 200_000))
    cases = [
        (
            "app/LICENSE",
            f"Copyright Nobody\n\n{make_license_header('MIT')}",
            "MIT",
            "app/LICENSE",
        ),
        ("app/src/deep/main.py", "print(1)", "MIT", "app/LICENSE"),
        ("./app//empty.py", None, "MIT", "app/LICENSE"),
        ("app/license.py", "def check(): ...", "MIT", "app/LICENSE"),
        (
            "app/own.py",
            f"# All rights reserved.\n#\n{make_license_header('Apache-2.0')}\n\nx = 1",
            "Apache-2.0",
            "app/own.py",
        ),
        (
            "app/book.txt",
            f"{long_text}\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
            "app/book.txt",
        ),
        (
            "app/vendor/COPYING",
            make_license_header("GPL-2.0"),
            "GPL-2.0",
            "app/vendor/COPYING",
        ),
        (
            "app/vendor/LICENSE.md",
            make_license_header("BSD-3-Clause"),
            "BSD-3-Clause",
            "app/vendor/LICENSE.md",
        ),
        ("app/vendor/lib/a.c", "", "BSD-3-Clause", "app/vendor/LICENSE.md"),
        ("app/closed/LICENSE", "Ask us first.", "NOASSERTION", "app/closed/LICENSE"),
        ("app/closed/b.c", "int b;", "NOASSERTION", "app/closed/LICENSE"),
        ("apple/c.c", "He lost his driving license under the bridge.", None, None),
        (None, "int d;", None, None),
        (None, "All rights reserved.", "LicenseRef-Proprietary", None),
    ]
    rows = [(doc_id, path, text) for doc_id, (path, text, *_) in enumerate(cases)]
    result = scan_licenses(files(spark, [*rows, rows[0], (None, "app/x.py", "")]))
    expected = [(doc_id, *case[2:]) for doc_id, case in enumerate(cases)]
    assert collect_sorted_tuples(result, "doc_id", "license", "license_path") == [
        (None, "MIT", "app/LICENSE"),
        expected[0],
        *expected,
    ]
    rows_by_id = collect_by_id(result)
    assert [rows_by_id[doc_id]["origin"] for doc_id in (0, 1, 12)] == [
        "own",
        "inherited",
        None,
    ]


def test_similarity_matches_reference_tfidf_cosine(spark):
    rng = random.Random(1)
    templates = [(f"L{i}", " ".join(generate_words(rng, 6, 12))) for i in range(4)]
    texts = [
        " ".join(generate_words(rng, rng.randrange(1, 9), rng.randrange(1, 15)))
        for _ in range(300)
    ]
    doc_frequencies = Counter(term for text in texts for term in set(text.split()))

    def compute_unit_tfidf(text: str) -> dict[str, float]:
        counts = Counter(re.findall(r"\w+", text)).items()
        weights = {
            term: (1 + math.log(n)) * (1 + math.log(301 / (1 + doc_frequencies[term])))
            for term, n in counts
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    result = collect_by_id(
        scan_licenses(
            files(spark, [(n, "a.txt", text) for n, text in enumerate(texts)]),
            templates,
            0.6,
        )
    )
    for doc_id, doc_vector in enumerate(map(compute_unit_tfidf, texts)):
        max_similarity = max(
            sum(
                doc_vector.get(term, 0) * weight
                for term, weight in compute_unit_tfidf(text).items()
            )
            for _, text in templates
        )
        assert result[doc_id]["similarity"] == (
            pytest.approx(max_similarity) if max_similarity >= 0.6 else None
        )


def test_empty_table(spark):
    assert scan_licenses(files(spark, [])).isEmpty()
