"""Synthetic documents and shared edge cases for testing corpus operators."""

import random
import re

from pyspark.sql import functions as F

from tests.support import collect_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")

# Synthetic inputs: null, empty and blank text, Unicode whitespace, and non-BMP and control characters.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "  lead and trail  ",
    "no\u00a0break\u2003em\u0085next\u001cfile line",
    "\ufeff😀 naïve İstanbul ΟΔΟΣ 漢字 \x00nul\x00 e\u0301",
    "x" * 5_000,
]


def split_words(text: str | None) -> list[str]:
    return WORD.findall(text or "")


def generate_words(
    rng: random.Random, n_words: int, vocab_size: int = 5_000
) -> list[str]:
    return [f"w{rng.randrange(vocab_size)}" for _ in range(n_words)]


def make_documents_df(spark, texts):
    """Create a documents DataFrame from texts (assigned ids from 0) or ``(id, text)`` tuples."""
    rows = [
        entry if isinstance(entry, tuple) else (doc_id, entry)
        for doc_id, entry in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string")


def with_conflicting_columns(df, *names: str):
    """Add columns whose names collide with output or intermediate columns, plus a passthrough column."""
    return df.withColumns(
        {name: F.lit("extra") for name in (*names, "count", "_salt", "odd.name")}
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    return {row[key]: row for row in collect_rows(df)}


def assert_native(df) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)
