import random

import pytest
import xxhash
from pyspark.sql import functions as F

from tagflow.llm.fingerprints import WIDTHS, compare_versions, diff_fingerprints
from tests.llm.support import EDGE_CASE_TEXTS, assert_native, with_conflicting_columns
from tests.support import collect_rows


def hash_lines(text: str | None) -> set[int]:
    lines = {line.strip(" \t\v\f\r") for line in (text or "").split("\n")} - {""}
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), seed=42), signed=True)
        for line in lines
    }


def make_paragraphs(*numbers: int) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def compare_text_pairs(spark, pairs):
    versions = with_conflicting_columns(
        spark.createDataFrame(pairs, "text string, draft string"),
        "fingerprint",
        "new_difference",
    )
    return compare_versions(versions, new="draft")


def test_diff_recovers_exactly_the_changed_paragraphs(spark):
    rng = random.Random(0)
    pairs = [(old, new) for old in EDGE_CASE_TEXTS for new in EDGE_CASE_TEXTS] + [
        ("a\n\n a \r\nb", "b\na")
    ] * 2
    pairs += [
        [make_paragraphs(*rng.choices(range(size), k=size)) for _ in range(2)]
        for size in range(1, 200)
    ]
    pairs += [
        (make_paragraphs(*range(20_000)), make_paragraphs(*range(10_000, 21_000))),
        (make_paragraphs(*range(500)), None),
    ]
    result = compare_text_pairs(spark, pairs)
    assert_native(result)
    rows = collect_rows(result)
    for row in rows:
        old, new, diff = (
            hash_lines(row["text"]),
            hash_lines(row["draft"]),
            row["new_difference"],
        )
        assert (sorted(diff["removed"]), sorted(diff["added"])) == (
            sorted(old - new),
            sorted(new - old),
        )
        assert diff["likeness"] == pytest.approx(
            len(old & new) / len(old | new) if old | new else 1
        )
        assert (row["fingerprint"] == row["new_fingerprint"]) == (old == new)
    assert len(rows) == len(pairs) and set(WIDTHS[:3]) < {
        row["new_difference"]["width"] for row in rows
    }


def test_stored_fingerprints_recover_small_diff_of_long_text(spark):
    pairs = [
        (make_paragraphs(*range(5_000)), make_paragraphs(*range(shift, 5_000 + shift)))
        for shift in (2, 100)
    ]
    fingerprints = compare_text_pairs(spark, pairs).select(
        "fingerprint", "new_fingerprint"
    )
    small_edit, large_edit = collect_rows(
        fingerprints.withColumn(
            "found", diff_fingerprints(*map(F.col, fingerprints.columns))
        )
    )
    assert (
        set(small_edit["found"]["removed"]) == hash_lines(make_paragraphs(0, 1))
        and len(small_edit["fingerprint"]) < 1_000
    )
    assert set(small_edit["found"]["added"]) == hash_lines(
        make_paragraphs(5_000, 5_001)
    )
    assert large_edit["found"] is None


def test_empty_table(spark):
    assert collect_rows(compare_text_pairs(spark, [])) == []
