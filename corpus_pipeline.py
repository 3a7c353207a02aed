"""Process raw documents into packed training sequences.

Usage: python corpus_pipeline.py DATA OUTPUT

Each stage consumes the previous stage's output. Quality filtering runs first, so that no good document
is dropped as a duplicate of a low-quality one. Document deduplication precedes substring deduplication,
which would otherwise leave fragments of duplicates behind. PII is redacted after that, because its
placeholders would make different texts look alike.

Every stage processes long texts without truncation, drops extra columns, preserves nulls in ``lang`` and
``source``, and returns an empty result for empty input. Stages that modify text recompute ``n_chars``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tagflow.llm.frames import stored
from tagflow.llm.jaccard_join import similarity_classes
from tagflow.llm.quality import assess_quality
from tagflow.llm.reports import pack_with_checksums, read_trusted_ids
from tagflow.llm.sanitisation import sanitise
from tagflow.llm.substring_dedup import remove_repeats
from tagflow.llm.tables import load

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by quality, regardless of duplicates or null ids. Null and empty texts fail as too short."""
    return (
        assess_quality(docs, read_trusted_ids(spark, sf_dir))
        .where("kept")
        .select(COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row with the lowest id per similarity cluster. Rows with no words or a null id are kept."""
    clusters = similarity_classes(docs)
    duplicate_ids = clusters.where(F.col("component_id") != F.col("doc_id")).select(
        "doc_id"
    )
    docs_with_id = docs.select(COLUMNS).where(F.col("doc_id").isNotNull())
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy(*COLUMNS[1:]))
    deduped = (
        docs_with_id.withColumn("nth", row_num)
        .where(F.col("nth") == 1)
        .join(duplicate_ids, "doc_id", "anti")
    )
    return deduped.select(COLUMNS).union(
        docs.select(COLUMNS).where(F.col("doc_id").isNull())
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that occurred earlier, and drop documents that have no words left as a result.

    Rows with no words or a null id are unchanged, and duplicate rows get identical results.
    """
    deduped = remove_repeats(docs)
    return _refresh_char_count(
        deduped.where(
            (F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words"))
        )
    )


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Redact PII and the terms that disclose it. No rows are dropped, and null text stays null."""
    return _refresh_char_count(sanitise(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's chunks with their ids and sequence positions. Null text is packed as empty."""
    return pack_with_checksums(docs)


STAGES = [
    ("quality_rules", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("personal_data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in the shared directory."""
    docs = load(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stored(lambda df: stage_fn(spark, df, sf_dir))(docs)
    return docs


def _refresh_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder with documents.parquet and labels.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    spark = (
        SparkSession.builder.appName("corpus pipeline")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
