"""Finding the licence of every file: its own notice, or else the licence file nearest above it.

Each line and paragraph of a file, and the whole of a licence file, is a sparse TF-IDF vector over the
terms of the corpus, and is compared with the templates by cosine. A passage cannot reach the
threshold on a template's commonest terms alone, so only those with one of its rarer terms are scored.
Everything runs on built-in functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tagflow.execution import stage
from tagflow.functions.columns import all_not_null
from tagflow.llm.expressions import group_consecutive, record
from tagflow.llm.frames import look_up, stored
from tagflow.llm.license_templates import FALLBACK_LICENSE, TEMPLATES
from tagflow.llm.vocabulary import TERM_CHARACTERS, document_frequencies, extract_terms

UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.[0-9]+)*)?(\.(txt|md|rst|lesser))?$"

# Paragraphs end at a line without terms, such as an empty line of a comment.
_PARAGRAPH_END_PATTERN = rf"\n[^{TERM_CHARACTERS}\n]*+\n"


@stored
def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
) -> DataFrame:
    """For each row of ``doc_id``, ``path`` and ``text``: the first two, and where its licence comes from.

    ``license`` is that of the most similar template, the first by name among equals, and ``similarity``
    its cosine. ``origin`` is ``own`` or ``inherited``, and ``license_path`` names the file with the notice.
    All four are null if nothing applies. A licence file that matches no template is ``NOASSERTION``
    and hides those further up; of several in one folder, the most similar one is passed down.

    A null or empty text has no notice. A null path inherits nothing. Repeated rows and null ids are
    returned as they come, and other columns are dropped. ``templates`` are pairs of licence and text. Long
    texts are taken whole, and an empty table gives no rows.
    """
    is_license_file = F.coalesce(
        F.col("path").rlike(_LICENSE_FILE_PATTERN), F.lit(False)
    )
    key = record(doc_id=F.col("doc_id"), content=F.xxhash64("path", "text"))
    files = files.select(
        key.alias("file"), "path", "text", is_license_file.alias("is_license_file")
    )
    unknown = record(license=F.lit(UNKNOWN_LICENSE), similarity=F.lit(0.0))
    own = F.coalesce("match", F.when(F.col("is_license_file"), unknown)).withField(
        "path", F.col("path")
    )
    steps = F.filter(
        F.split(F.regexp_replace("path", "[^/]*$", ""), "/"),
        lambda name: ~name.isin("", "."),
    )
    scanned = files.join(
        _find_best_matches(files, templates, min_similarity), "file", "left"
    )
    scanned = stage(
        scanned.select(
            "file", "path", "is_license_file", own.alias("own"), steps.alias("folder")
        )
    )

    found = look_up(
        scanned,
        _resolve_inherited_licenses(scanned),
        "folder",
        "n_files",
        "file",
        "left",
    )
    notice = F.coalesce("own", "inherited")
    return found.select(
        "file.doc_id",
        "path",
        notice["license"].alias("license"),
        notice["similarity"].alias("similarity"),
        F.when(all_not_null("own"), "own")
        .when(all_not_null("inherited"), "inherited")
        .alias("origin"),
        notice["path"].alias("license_path"),
    )


def _find_best_matches(
    files: DataFrame, templates: Sequence[tuple[str, str]], min_similarity: float
) -> DataFrame:
    """Each ``file``'s best ``match``, if any. A passage is scored once, however many files have it."""
    frequencies = document_frequencies(files)
    n_files = files.count()
    vectors = stage(_build_template_vectors(templates, frequencies, n_files))
    reaches = dict(vectors.groupBy("term").max("reach").collect())
    telling = [term for term, reach in reaches.items() if reach >= min_similarity]

    def may_match(text: Column) -> Column:
        return F.exists(extract_terms(text), lambda term: term.isin(telling))

    whole = F.array(F.when(F.col("is_license_file"), F.col("text")))
    passages = F.array_distinct(
        F.concat(F.split("text", "\n"), F.split("text", _PARAGRAPH_END_PATTERN), whole)
    )
    passages = F.when(may_match(F.col("text")), F.filter(passages, may_match))
    places = files.select("file", F.explode(passages).alias("text"))
    places = stage(places.withColumn("passage", F.unhex(F.md5("text"))))

    counts = places.dropDuplicates(["passage"]).select(
        "passage", F.inline(_term_counts(F.col("text")))
    )
    weighted = look_up(counts, frequencies, "term", "n_docs", "passage").withColumn(
        "weight", _tf_idf_weight(n_files)
    )
    is_listed = F.col("term").isin(list(reaches))
    sparse = weighted.groupBy("passage").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("norm"),
        F.collect_list(F.when(is_listed, F.struct("term", "weight"))).alias("listed"),
    )
    products = sparse.select("passage", "norm", F.inline("listed")).join(
        F.broadcast(vectors), "term"
    )
    cosine = F.round(F.sum(F.col("weight") * F.col("share") / F.col("norm")), 9)
    scores = products.groupBy("passage", "template", "license").agg(
        cosine.alias("similarity")
    )
    scores = scores.where(F.col("similarity") >= min_similarity)
    matches = scores.groupBy("passage").agg(
        _select_best_match(F.struct("license", "similarity")).alias("match")
    )

    matches = stage(places.groupBy("passage").count().join(matches, "passage", "left"))
    matched = look_up(places.drop("text"), matches, "passage", "count", "file").where(
        all_not_null("match")
    )
    return matched.groupBy("file").agg(
        _select_best_match(F.col("match")).alias("match")
    )


def _build_template_vectors(
    templates: Sequence[tuple[str, str]], frequencies: DataFrame, n_files: int
) -> DataFrame:
    """One row per term of a template, with its ``share`` of the template's unit vector.

    A term's ``reach`` is the highest cosine that a passage without any heavier term can have.
    """
    entries = F.posexplode(
        F.array(
            *[record(license=F.lit(name), text=F.lit(text)) for name, text in templates]
        )
    )
    listed = frequencies.sparkSession.range(1).select(
        entries.alias("template", "entry")
    )
    counts = listed.select(
        "template", "entry.license", F.inline(_term_counts(F.col("entry.text")))
    )
    in_corpus = frequencies.join(F.broadcast(counts), "term", "semi")
    weights = counts.join(F.broadcast(in_corpus), "term", "left").withColumn(
        "weight", _tf_idf_weight(n_files)
    )
    template = Window.partitionBy("template")
    squares = F.sum(F.pow("weight", 2))
    share = F.col("weight") / F.sqrt(squares.over(template))
    reach = F.sqrt(
        squares.over(template.orderBy("weight", "term")) / squares.over(template)
    )
    return weights.select(
        "template",
        "license",
        "term",
        share.alias("share"),
        F.round(reach, 9).alias("reach"),
    )


def _resolve_inherited_licenses(scanned: DataFrame) -> DataFrame:
    """Each ``folder`` with its ``n_files`` and the notice ``inherited`` from the nearest licence file."""
    granted = F.when(F.col("is_license_file"), F.col("own"))
    folders = scanned.groupBy("folder").agg(
        F.count("*").alias("n_files"), _select_best_match(granted).alias("grant")
    )
    folders = stage(folders)
    above = F.transform(
        F.sequence(F.lit(0), F.size("folder")),
        lambda depth: F.slice("folder", 1, depth),
    )
    paths = folders.select(
        "folder", "n_files", F.explode_outer(above).alias("ancestor")
    )
    grants = folders.select(F.col("folder").alias("ancestor"), "grant")
    grants = stage(paths.groupBy("ancestor").count().join(grants, "ancestor", "left"))
    nearest = F.max_by("grant", F.when(F.col("grant").isNotNull(), F.size("ancestor")))
    offers = look_up(paths, grants, "ancestor", "count", "folder", "left")
    return stage(offers.groupBy("folder", "n_files").agg(nearest.alias("inherited")))


def _term_counts(text: Column) -> Column:
    ordered = F.transform(
        F.sort_array(extract_terms(text)), lambda term: record(term=term)
    )
    return F.transform(
        group_consecutive(ordered, "term"),
        lambda same: record(term=same[0]["term"], n_times=F.size(same)),
    )


def _tf_idf_weight(n_files: int) -> Column:
    return (1 + F.log("n_times")) * (
        1 + F.log((1 + n_files) / (1 + F.zeroifnull("n_docs")))
    )


def _select_best_match(match: Column) -> Column:
    """The most similar of the matches that name a licence, or else of the others."""
    is_vague = match["license"].isin(FALLBACK_LICENSE, UNKNOWN_LICENSE)
    ranked = record(is_vague=is_vague, distance=-match["similarity"], match=match)
    return F.min(F.when(match.isNotNull(), ranked))["match"]
