"""Reports that run each operator on the tables in a data directory, replacing large outputs with hashes.

A report has one small row per document or chunk, so two runs or two corpora are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tagflow.llm import bpe, quality, toxicity
from tagflow.llm.chat import format_chats
from tagflow.llm.expressions import null_to_empty
from tagflow.llm.jaccard_join import similarity_classes
from tagflow.llm.packing import pack_documents
from tagflow.llm.personal_data import FORMAL_KINDS
from tagflow.llm.sanitisation import sanitise
from tagflow.llm.substring_dedup import remove_repeats
from tagflow.llm.tables import load
from tagflow.llm.tokenizing import ID_TYPE, resolve_vocabulary_path

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 1
TOXICITY_THRESHOLD = 0.3


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled as high quality."""
    return load(spark, data_dir, "labels").where(F.col("quality") == 1).select("doc_id")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality statistics and whether it passes the filter."""
    assessed = quality.assess_quality(
        load(spark, data_dir, "documents"), read_trusted_ids(spark, data_dir)
    )
    return assessed.select("doc_id", *quality.COLUMNS)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using five-word shingles and a 0.75 Jaccard threshold."""
    return similarity_classes(load(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and removed word counts and a hash of the remaining space-joined words."""
    deduplicated = remove_repeats(
        load(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = F.trim(
        F.regexp_replace(null_to_empty("text"), r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's structured PII counts by kind, a hash of those spans, and all redacted spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return sanitise(load(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in FORMAL_KINDS
        ],
        F.sha2(format_spans(filter_spans(*FORMAL_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def formatted_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation's roles and format it as training text."""
    return format_chats(load(spark, data_dir, "conversations"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels for a quarter of the ids are ``held_out`` for evaluation."""
    docs = load(spark, data_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    train_labels = load(spark, data_dir, "labels").where(~held_out)
    labelled = docs.select("doc_id", F.xxhash64("text").alias("text_hash")).join(
        train_labels, "doc_id"
    )
    text_labels = labelled.groupBy("text_hash").agg(
        F.max(F.col("toxic") == 1).alias("is_toxic")
    )
    prior = text_labels.agg(F.avg(F.col("is_toxic").cast("int"))).first()[0] or 0.0
    model = toxicity.train(docs, train_labels.where(F.col("toxic") == 1), prior)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded bytes."""
    ranks = bpe.read_ranks(resolve_vocabulary_path(RANK_FILE, tokenizer_dir))
    return bpe.decode(
        bpe.encode(load(spark, data_dir, "documents"), ranks), ranks
    ).select(
        "doc_id",
        (F.length("token_ids") / ID_TYPE.itemsize).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_with_checksums(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents and return each chunk with its token ids and a checksum for the data loader to verify."""
    chunks = pack_documents(
        docs, resolve_vocabulary_path(TOKENIZER_FILE, tokenizer_dir), END_ID
    )
    checksum = F.crc32("token_ids").alias("ids_crc32")
    return chunks.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def packing_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_with_checksums(load(spark, data_dir, "documents"), tokenizer_dir).drop(
        "token_ids"
    )
