import random
from collections import Counter

from tagflow.llm.quality import COLUMNS, assess_quality
from tagflow.llm.reports import quality_verdicts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_table, collect_rows


def reference_statistics(text: str | None) -> dict:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 20
        or 100 * len(repeated_positions) > 30 * len(words),
    }


def ids(spark, *doc_ids):
    return spark.createDataFrame([(doc_id,) for doc_id in doc_ids], "doc_id long")


def test_statistics_for_edge_case_rows_without_trusted_text(spark):
    rng = random.Random(0)
    repeated_phrase = generate_words(rng, 9)
    at_limit, over_limit = (
        " ".join(repeated_phrase + generate_words(rng, size) + repeated_phrase)
        for size in (42, 41)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        at_limit,
        over_limit,
        "a\n \na\n \na \n<b> & #",
        "la " * 9,
        " ".join(generate_words(rng, 300_000)),
    ]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*texts, (0, None), (None, at_limit)]),
        "kept",
        "log_ratio",
        "marked",
    )
    result = collect_rows(assess_quality(docs, ids(spark, None, 0, 0, 99)))
    assert len(result) == len(texts) + 2
    for row in result:
        assert reference_statistics(row["text"]).items() <= row.items()
        assert (row["log_ratio"], row["kept"], row["marked"]) == (
            0,
            not row["base_failed"],
            "extra",
        )
    assert [row["kept"] for row in result if row["text"] in (at_limit, over_limit)] == [
        True,
        False,
        True,
    ]


def test_rejects_text_dissimilar_to_trusted_documents(spark):
    rng = random.Random(1)
    # Synthetic low-quality texts that pass the base rules: navigation menus and repeated words.
    low_quality_texts = [" ~ ".join(generate_words(rng, 60)) for _ in range(10)]
    low_quality_texts += [
        " ".join(word for word in generate_words(rng, 20) for _ in range(4))
        for _ in range(10)
    ]
    docs = make_documents_df(
        spark,
        [" ".join(generate_words(rng, 100)) for _ in range(100)] + low_quality_texts,
    )
    result = collect_by_id(assess_quality(docs, ids(spark, *range(30))))
    assert [result[doc_id]["kept"] for doc_id in range(120)] == [True] * 100 + [
        False
    ] * 20
    assert (
        collect_by_id(assess_quality(docs.repartition(3), ids(spark, *range(30), 5)))
        == result
    )


def test_empty_table(spark):
    result = assess_quality(make_documents_df(spark, []), ids(spark))
    assert result.isEmpty() and set(COLUMNS) <= set(result.columns)


def test_report_on_sample_data(spark, sample):
    result = collect_by_id(quality_verdicts(spark, sample))
    for doc in read_table(sample, "documents"):
        assert (
            reference_statistics(doc["text"]).items() <= result[doc["doc_id"]].items()
        )
    eval_labels = [
        label
        for label in read_table(sample, "labels")
        if not result[label["doc_id"]]["base_failed"]
    ]
    assert sum(
        result[label["doc_id"]]["kept"] == label["quality"] for label in eval_labels
    ) > 0.99 * len(eval_labels)
