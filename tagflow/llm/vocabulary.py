"""Term extraction and document frequencies for a corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.llm.frames import stored

TERM_CHARACTERS = r"\p{L}\p{M}\p{N}"
TERM_PATTERN = f"[{TERM_CHARACTERS}]+"


def extract_terms(text: Column, pattern: str = TERM_PATTERN) -> Column:
    """Tokenize text into lowercase terms, by default runs of letters and digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(pattern), 0)


@stored
def document_frequencies(docs: DataFrame) -> DataFrame:
    """Return each ``term`` with ``n_docs``, the number of documents whose ``text`` contains it."""
    doc_terms = docs.select(
        F.explode(F.array_distinct(extract_terms(F.col("text")))).alias("term")
    )
    return doc_terms.groupBy("term").agg(F.count("*").alias("n_docs"))
