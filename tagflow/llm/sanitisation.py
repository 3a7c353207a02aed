"""Removing personal data together with the terms that would give it away.

Blanking an address helps little if a rare word in its text occurs only where that address does. The
pointwise mutual information of a term and an entity, as a share of the entity's own information
content, says how much of the entity the term discloses: 1 if the term never occurs without it, and 0
if they are independent (Sanchez and Batet, "C-sanitized: a privacy model for document redaction and
sanitization", 2016). Both are estimated from the whole corpus, with built-in functions only.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import all_not_null, evaluate_once
from tagflow.llm.expressions import let, record
from tagflow.llm.frames import look_up, stored, with_struct_fields
from tagflow.llm.personal_data import (
    find_pattern_spans,
    empty_spans,
    find_pii_spans,
    running_max_end,
    replace_spans,
)
from tagflow.llm.vocabulary import TERM_PATTERN, document_frequencies, extract_terms

REDACTION_PLACEHOLDER = "[REDACTED]"

_STEM_LENGTH = 3


@dataclass(frozen=True)
class RedactionPolicy:
    """What is protected besides addresses and numbers, and how much of it a term may disclose.

    A term occurs with an entity if one document has both, however far apart they stand.
    """

    listed: tuple[str, ...] = ()
    max_disclosure: float = 0.9


def sanitise(docs: DataFrame, policy: RedactionPolicy = RedactionPolicy()) -> DataFrame:
    """Replace personal data in ``text``, and add the ``spans`` (kind, start, end) that it had in the input.

    An entity becomes its kind, as in ``[EMAIL]``. A term that discloses too much of one of the document's
    entities becomes its first three characters and a star if those are harmless, and ``[REDACTED]`` if
    not. A document without any entity has nothing to give away, is left as it is and is not shuffled.

    A null text stays null and has no spans. Every row counts and is returned, be it repeated or without an
    id. A term right at the threshold stays. Long texts are taken whole, columns named like a result are
    replaced, and an empty table stays empty.
    """
    text = F.col("text")
    protected = find_pii_spans(text, policy.listed)
    has_entities = F.size(protected) > 0
    suspects = _find_risky_terms(docs.select("doc_id", "text"), protected, policy)
    suspects = suspects.select(F.struct("row", "reveals").alias("spans"))
    holders = (
        docs.drop("spans")
        .where(has_entities)
        .join(suspects, _row_key() == F.col("spans.row"), "left")
    )
    cleaned = let(
        protected,
        lambda entities: _sanitise_text(text, entities, F.col("spans.reveals")),
    )
    untouched = (
        docs.drop("spans")
        .where(~has_entities)
        .withColumn("spans", _drop_span_values(empty_spans()))
    )
    return untouched.union(with_struct_fields(holders, cleaned, ("text", "spans")))


def find_disclosures(
    holders: DataFrame, frequencies: DataFrame, n_docs: int, above: float
) -> DataFrame:
    """Each ``entity`` and ``term`` or stem in two different texts whose ``disclosure`` is ``above`` a share.

    Copies of one text are no evidence of a tie. A stem is taken to be only as frequent as its most
    frequent term, which errs towards removing rather than generalising. A pair is not counted if the term
    is too frequent to disclose that much even if all the entity's documents had it.
    """

    def disclosure(n_both: str) -> Column:
        information = F.log(n_docs / F.col("n_mentioning"))
        mutual_information = information + F.log(
            F.col(n_both) / F.greatest("n_docs", n_both)
        )
        return F.try_divide(mutual_information, information)

    mentions = holders.select(
        "holder", "text_hash", F.explode("entities").alias("entity")
    )
    mentions = stage(
        look_up(
            mentions,
            stage(_find_recurring_entities(mentions)),
            "entity",
            "n_mentioning",
            "holder",
        )
    )

    shared = frequencies.where(F.col("n_docs") > 1)
    stems = shared.groupBy(_stem(F.col("term")).alias("term")).agg(
        F.max("n_docs").alias("n_docs")
    )
    with_stems = F.array_union("terms", F.transform("terms", _stem))
    held = holders.join(mentions, "holder", "semi").select(
        "holder", F.explode(with_stems).alias("term")
    )
    held = look_up(held, shared.union(stage(stems)), "term", "n_docs", "holder")

    pairs = mentions.join(held, "holder").where(disclosure("n_mentioning") > above)
    pairs = pairs.groupBy("entity", "term", "n_mentioning", "n_docs").agg(
        F.count("*").alias("n_both"), _has_distinct_texts().alias("is_varied")
    )
    pairs = pairs.where("is_varied").select(
        "entity", "term", disclosure("n_both").alias("disclosure")
    )
    return pairs.where(F.col("disclosure") > above)


@stored
def _find_risky_terms(
    docs: DataFrame, protected: Column, policy: RedactionPolicy
) -> DataFrame:
    """Each ``row`` with entities, and in ``reveals`` its risky terms with their entities and replacements."""
    frequencies = document_frequencies(docs)
    holders = stage(_holders(docs, protected))
    risky = stage(
        find_disclosures(holders, frequencies, docs.count(), policy.max_disclosure)
    )

    term = F.col("term")
    risky_stems = risky.select(
        "entity", term.alias("stem"), F.lit(True).alias("is_risky")
    )
    is_harmless = (F.count("is_risky") == 0) & (F.length(term) > _STEM_LENGTH)
    replacement = F.when(is_harmless, _stem(term)).otherwise(REDACTION_PLACEHOLDER)
    reveals = record(
        term=term, entities=F.collect_list("entity"), replacement=replacement
    )
    with_stems = risky.withColumn("stem", _stem(term)).join(
        risky_stems, ["entity", "stem"], "left"
    )
    revealing = with_stems.groupBy("term").agg(reveals.alias("reveals"))

    held = holders.select("row", F.explode("terms").alias("term"))
    found = look_up(
        held,
        stage(frequencies.join(revealing, "term", "left")),
        "term",
        "n_docs",
        "row",
    )
    return (
        found.where(all_not_null("reveals"))
        .groupBy("row")
        .agg(F.collect_set("reveals").alias("reveals"))
    )


def _holders(docs: DataFrame, protected: Column) -> DataFrame:
    """The different ``entities`` and ``terms`` of each row with entities; ``holder`` tells repeats apart."""
    entities = evaluate_once(F.array_distinct(F.transform(protected, _entity_hash)))
    rows = docs.withColumn("entities", entities).where(F.size("entities") > 0)
    return rows.select(
        F.monotonically_increasing_id().alias("holder"),
        _row_key().alias("row"),
        F.xxhash64("text").alias("text_hash"),
        "entities",
        F.array_distinct(extract_terms(F.col("text"))).alias("terms"),
    )


def _find_recurring_entities(mentions: DataFrame) -> DataFrame:
    """Each ``entity`` that two different texts have, with the number of its rows, ``n_mentioning``.

    Entities of exactly the same texts are disclosed by the same terms, so one stands for them all. Two
    versions of a directory thus cost one pair per term, not one per term and address.
    """
    entities = mentions.groupBy("entity").agg(
        F.count("*").alias("n_mentioning"),
        F.sum(F.col("text_hash").cast("decimal(38, 0)")).alias("texts_hash"),
        _has_distinct_texts().alias("is_varied"),
    )
    alike = entities.where("is_varied").groupBy("texts_hash", "n_mentioning")
    return alike.agg(F.min("entity").alias("entity")).drop("texts_hash")


def _has_distinct_texts() -> Column:
    return F.min("text_hash") < F.max("text_hash")


def _sanitise_text(text: Column, entities: Column, reveals: Column) -> Column:
    def concerning(own: Column) -> Column:
        relevant = F.filter(
            reveals, lambda term: F.arrays_overlap(term["entities"], own)
        )
        return F.map_from_entries(
            F.transform(
                relevant, lambda term: F.struct(term["term"], term["replacement"])
            )
        )

    def with_replacements(replacements: Column) -> Column:
        def replacement(span: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["kind"] == "term", replacements[F.lower(span["value"])]
            ).otherwise(placeholder)

        risky = find_pattern_spans(
            text,
            TERM_PATTERN,
            "term",
            lambda value: replacements[F.lower(value)].isNotNull(),
        )
        spans = F.sort_array(
            F.concat(
                entities,
                F.when(F.size(replacements) > 0, risky).otherwise(empty_spans()),
            )
        )
        return let(
            let(spans, _drop_nested_terms),
            lambda final: record(
                text=replace_spans(text, final, replacement),
                spans=_drop_span_values(final),
            ),
        )

    return let(let(F.transform(entities, _entity_hash), concerning), with_replacements)


def _drop_nested_terms(spans: Column) -> Column:
    def outer(span: Column, reached: Column) -> Column:
        return F.when((span["kind"] != "term") | (span["end"] > reached), span)

    return F.filter(
        F.zip_with(spans, running_max_end(spans), outer), lambda span: span.isNotNull()
    )


def _drop_span_values(spans: Column) -> Column:
    """The spans without their values, which are not to be passed on."""
    return F.transform(
        spans,
        lambda span: record(kind=span["kind"], start=span["start"], end=span["end"]),
    )


def _entity_hash(span: Column) -> Column:
    """The same hash for all spellings of an entity that differ in case or in the grouping of digits."""
    is_number = span["kind"].isin("card", "phone")
    value = F.when(is_number, F.regexp_replace(span["value"], "[^0-9]", "")).otherwise(
        F.lower(span["value"])
    )
    return F.xxhash64(span["kind"], value)


def _stem(term: Column) -> Column:
    return F.concat(F.substring(term, 1, _STEM_LENGTH), F.lit("*"))


def _row_key() -> Column:
    return F.xxhash64("doc_id", "text")
