"""Tests for the corpus pipeline. All documents are synthetic."""

import random
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import COLUMNS, STAGES, run
from tagflow.llm.reports import TOKENIZER_FILE
from tagflow.llm.tables import SCHEMAS
from tagflow.llm.tokenizing import resolve_vocabulary_path
from tests.llm.support import EDGE_CASE_TEXTS, generate_words, with_conflicting_columns
from tests.support import collect_rows


def table(spark, rows):
    return spark.createDataFrame(
        [(*row, None, None, None) for row in rows], SCHEMAS["documents"]
    )


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    expected = {doc_id: " ".join(generate_words(rng, 80)) for doc_id in range(40)}
    dirty_texts = {
        38: f"{expected[38]} {expected[0]}",
        39: f"{expected[39]} nobody@example.com",
        40: " ~ ".join(generate_words(rng, 200)),
        41: None,
        42: expected[1],
        43: f"{expected[2]} again",
    }
    table(spark, [*(expected | dirty_texts).items(), (5, expected[5])]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    labels = spark.createDataFrame(
        [(doc_id, 1, 0) for doc_id in range(20)], SCHEMAS["labels"]
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))

    token_ids_by_doc = defaultdict(list)
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(TOKENIZER_FILE))
    for piece in collect_rows(run(spark, str(tmp_path)).orderBy("start")):
        token_ids_by_doc[piece["doc_id"]] += np.frombuffer(
            piece["token_ids"], "<u4"
        ).tolist()
    expected |= {38: f"{expected[38]} ", 39: f"{expected[39]} [EMAIL]"}
    assert {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    } == expected


def test_each_stage_handles_edge_case_rows(spark, sample):
    rng = random.Random(1)
    duplicate_text = " ".join(generate_words(rng, 30))
    long_text = " ".join(generate_words(rng, 100_000))
    docs = table(
        spark,
        [
            *enumerate(EDGE_CASE_TEXTS),
            (20, duplicate_text),
            (20, duplicate_text),
            (None, duplicate_text),
            (21, long_text),
        ],
    )
    docs = with_conflicting_columns(
        docs, "kept", "nth", "component_id", "n_words", "spans", "length"
    )
    row_counts = {}
    for name, stage in STAGES[:-1]:
        result = stage(spark, docs, sample)
        assert result.columns == COLUMNS
        row_counts[name] = len(collect_rows(result))
    assert row_counts == {
        "quality_rules": 4,
        "near_duplicates": 11,
        "substring_dedup": 12,
        "personal_data": 12,
    }
    assert STAGES[-1][1](spark, docs, sample).where("start = 0").count() == 12


def test_empty_tables(spark, tmp_path):
    for name in ("documents", "labels"):
        spark.createDataFrame([], SCHEMAS[name]).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    assert run(spark, str(tmp_path)).isEmpty()
