import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tagflow.llm.reports import toxicity_scores
from tagflow.llm.toxicity import SparseRows, fit_positive_unlabelled, train
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_words,
    with_conflicting_columns,
)
from tests.support import read_table, collect_rows


def one_hot(columns: list[int]) -> SparseRows:
    return SparseRows(
        np.array(columns), np.ones(len(columns)), np.arange(len(columns) + 1)
    )


def test_class_prior_corrects_for_unlabelled_positives():
    # The toxic class prior is 20%. Feature 0 occurs in all toxic texts and in 25% of unlabelled texts.
    weights, bias = fit_positive_unlabelled(
        one_hot([0] * 200), one_hot([0] * 250 + [1] * 750), 0.2, np.ones(2)
    )
    assert 1 / (1 + np.exp(-weights - bias)) == pytest.approx([0.8, 0], abs=0.02)


def test_detects_unlabelled_toxic_documents_among_edge_case_rows(spark):
    rng = random.Random(0)
    # Synthetic toxic terms.
    toxic_texts = [
        " ".join(
            generate_words(rng, 60)
            + rng.choices(["Grobnak!", "snivelwit", "blargh,"], k=3)
        )
        for _ in range(60)
    ]
    clean_texts = [
        " ".join(generate_words(rng, size)) for size in [60] * 330 + [200_000]
    ] + EDGE_CASE_TEXTS
    docs = with_conflicting_columns(
        make_documents_df(
            spark,
            [*toxic_texts, *clean_texts, (None, toxic_texts[40]), (0, toxic_texts[0])],
        ),
        "score",
        "marked",
        "draw",
    )
    model = train(
        docs,
        make_documents_df(spark, [*toxic_texts[:20], (None, ""), (3, "")]),
        prior=0.15,
        max_examples=300,
    )
    result = collect_rows(model.score(docs))
    assert len(result) == len(toxic_texts) + len(clean_texts) + 2
    assert all(
        0 < row["score"] < 1 and (row["score"] >= 0.3) == (row["text"] in toxic_texts)
        for row in result
    )


def test_scoring_uses_features_beyond_int16_range(spark):
    # Synthetic toxic terms, each in only two texts. Including their stems, the feature count overflows int16.
    toxic_terms = [f"{i:04x}" for i in range(12_000)]
    chunks = [
        toxic_terms[start : start + 60] for start in range(0, len(toxic_terms), 60)
    ]
    toxic_texts = [
        " ".join(words) for chunk in chunks for words in (chunk, chunk[::-1])
    ]
    rng = random.Random(0)
    docs = make_documents_df(
        spark, toxic_texts + [" ".join(generate_words(rng, 60)) for _ in range(1_600)]
    )
    model = train(docs, make_documents_df(spark, toxic_texts), prior=0.2)
    assert all(
        (row["score"] >= 0.3) == (row["doc_id"] < len(toxic_texts))
        for row in collect_rows(model.score(docs))
    )
    assert len(model.cues) > 2**15


def test_duplicate_toxic_texts_do_not_change_scores(spark, tmp_path):
    rng = random.Random(0)
    # Synthetic toxic terms.
    toxic_texts = [
        " ".join([*generate_words(rng, size), "grobnak", "snivelwit"])
        for size in [400] + [60] * 59
    ]
    texts = toxic_texts + [" ".join(generate_words(rng, 60)) for _ in range(340)]

    def score_corpus(name: str, corpus: list[str]) -> list[float]:
        data_dir = tmp_path / name
        doc_ids = range(len(corpus))
        data_dir.mkdir()
        toxic_labels = pa.array(
            [int(text in toxic_texts) for text in corpus], pa.int32()
        )
        pq.write_table(
            pa.table({"doc_id": doc_ids, "text": corpus}),
            data_dir / "documents.parquet",
        )
        pq.write_table(
            pa.table({"doc_id": doc_ids, "toxic": toxic_labels}),
            data_dir / "labels.parquet",
        )
        result = collect_by_id(toxicity_scores(spark, str(data_dir)))
        return [result[doc_id]["score"] for doc_id in doc_ids]

    baseline = score_corpus("plain", texts)
    with_duplicates = score_corpus("flooded", texts + [toxic_texts[0]] * 2_000)
    assert [score >= 0.3 for score in with_duplicates[: len(texts)]] == [
        text in toxic_texts for text in texts
    ]
    assert with_duplicates == pytest.approx(baseline + [baseline[0]] * 2_000)


def test_scores_default_to_prior_without_training_examples(spark):
    empty_df = make_documents_df(spark, [])
    model = train(empty_df, empty_df, 0.1)
    assert model.score(empty_df).isEmpty()
    assert [
        row["score"]
        for row in collect_rows(model.score(make_documents_df(spark, [None, "a"])))
    ] == pytest.approx([0.1, 0.1])


def test_held_out_precision_and_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    result = collect_by_id(toxicity_scores(spark, data_dir))
    outcomes = [
        (label["toxic"], result[label["doc_id"]])
        for label in read_table(data_dir, "labels")
    ]
    outcomes = [(toxic, row["predicted"]) for toxic, row in outcomes if row["held_out"]]
    true_positives = outcomes.count((1, 1))
    assert true_positives > 0.9 * (
        true_positives + outcomes.count((1, 0))
    ) and true_positives > 0.9 * (true_positives + outcomes.count((0, 1)))


def test_held_out_labels_do_not_leak_into_training(spark, sample, tmp_path):
    labels = pq.read_table(f"{sample}/labels.parquet")
    train_mask = [
        zlib.crc32(str(doc_id).encode()) % 4 != 2
        for doc_id in labels["doc_id"].to_pylist()
    ]
    pq.write_table(labels.filter(pa.array(train_mask)), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample}/documents.parquet")
    assert collect_by_id(toxicity_scores(spark, str(tmp_path))) == collect_by_id(
        toxicity_scores(spark, sample)
    )
