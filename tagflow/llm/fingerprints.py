"""Fingerprints for recovering the paragraph-level difference between two texts.

A fingerprint is an invertible Bloom lookup table (Goodrich and Mitzenmacher, 2011). The digest of
each distinct paragraph is hashed to one cell in each of three rows. A cell stores the count of its
digests, their XOR, and the XOR of their checksums. Subtracting two tables cancels all shared paragraphs,
regardless of text length. A cell left with a single digest is pure: its digest can be read directly, and
removing that digest from its other cells can make them pure too. If this peeling stalls, the difference
is too large for the table, and decoding is retried with a wider one.

Only non-empty cells are stored. Everything is a column expression, so no shuffle or Python UDF is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagflow.functions.columns import evaluate_once
from tagflow.llm.expressions import group_consecutive, let, null_to_empty, record

# Cells per row. Fingerprints use the first width; the rest are for retries.
WIDTHS = [8 * 4**retry for retry in range(14)]

_NUM_HASHES = 3
_MAX_PEEL_ROUNDS = 24
_CELL_FIELDS = ("cell", "count", "digests", "checks")
_DIFF_SCHEMA = (
    "struct<removed: array<long>, added: array<long>, width: int, likeness: double>"
)


def compare_versions(docs: DataFrame, **versions: str) -> DataFrame:
    """Add the ``fingerprint`` of ``text`` and compare ``text`` with each named version column.

    ``compare_versions(docs, draft="draft_text")`` also adds ``draft_fingerprint`` and ``draft_difference``
    (see ``diff_texts``). A paragraph is a line with surrounding whitespace trimmed; paragraph order and
    duplicates are ignored. Null, empty or blank text has an empty fingerprint. Rows are processed
    independently. Long texts are not truncated, existing columns with an output name are overwritten, and
    empty input returns no rows.
    """
    result = docs.withColumn("fingerprint", fingerprint(F.col("text")))
    for name, column in versions.items():
        result = result.withColumn(f"{name}_fingerprint", fingerprint(F.col(column)))
        result = result.withColumn(
            f"{name}_difference",
            evaluate_once(diff_texts(F.col("text"), F.col(column))),
        )
    return result


def paragraph_digests(text: Column) -> Column:
    lines = F.transform(
        F.split(null_to_empty(text), "\n"),
        lambda line: F.btrim(line, F.lit(" \t\v\f\r")),
    )
    return F.array_distinct(
        F.transform(F.array_remove(lines, ""), lambda paragraph: F.xxhash64(paragraph))
    )


def fingerprint(text: Column) -> Column:
    """Serialize the narrowest table as a string of at most 24 cells, each four hexadecimal numbers."""
    cells = _table(paragraph_digests(text), F.lit(WIDTHS[0]))
    encoded = F.transform(
        cells,
        lambda cell: F.concat_ws(":", *[F.hex(cell[field]) for field in _CELL_FIELDS]),
    )
    return F.array_join(encoded, ",")


def diff_texts(old: Column, new: Column) -> Column:
    """Diff the paragraphs of two texts, using the first of the ``WIDTHS`` at which decoding succeeds.

    Returns a struct of the ``removed`` and ``added`` digests, the ``width`` used, and ``likeness``: the
    Jaccard similarity of the paragraph sets, or 1 if both are empty.
    """

    def decode_with_retries(digests: Column) -> Column:
        def try_width(diff: Column, width: Column) -> Column:
            tables = (_table(digests[side], width) for side in ("old", "new"))
            may_fit = (
                F.abs(F.size(digests["old"]) - F.size(digests["new"]))
                < _NUM_HASHES * width
            )
            return F.coalesce(diff, F.when(may_fit, _decode_difference(*tables, width)))

        return F.aggregate(F.lit(WIDTHS), F.lit(None).cast(_DIFF_SCHEMA), try_width)

    return let(
        record(old=paragraph_digests(old), new=paragraph_digests(new)),
        decode_with_retries,
    )


def diff_fingerprints(old: Column, new: Column) -> Column:
    """Diff two stored fingerprints as in ``diff_texts``; return null if the difference is too large to decode."""

    def parse_cell(values: Column) -> Column:
        return record(
            **{
                field: F.conv(values[idx], 16, -10).cast("long")
                for idx, field in enumerate(_CELL_FIELDS)
            }
        )

    def parse_table(encoded: Column) -> Column:
        return F.transform(
            F.array_remove(F.split(encoded, ","), ""),
            lambda text: let(F.split(text, ":"), parse_cell),
        )

    return _decode_difference(
        parse_table(null_to_empty(old)),
        parse_table(null_to_empty(new)),
        F.lit(WIDTHS[0]),
    )


def _table(digests: Column, width: Column) -> Column:
    return _sum_by_cell(_build_cell_entries(digests, 1, width))


def _build_cell_entries(digests: Column, count: int, width: Column) -> Column:
    def hash_to_cells(digest: Column) -> Column:
        fields = {
            "count": F.lit(count).cast("long"),
            "digests": digest,
            "checks": F.xxhash64(digest),
        }
        cell_ids = [
            row * width + F.pmod(F.xxhash64(digest, F.lit(row)), width)
            for row in range(_NUM_HASHES)
        ]
        return F.array(*[record(cell=cell_id, **fields) for cell_id in cell_ids])

    return F.flatten(F.transform(digests, hash_to_cells))


def _sum_by_cell(entries: Column) -> Column:
    """Aggregate entries by cell, dropping cells whose entries cancel out."""

    def add_entry(acc: Column, entry: Column) -> Column:
        xor_sums = {
            field: acc[field].bitwiseXOR(entry[field])
            for field in ("digests", "checks")
        }
        return record(
            cell=entry["cell"], count=acc["count"] + entry["count"], **xor_sums
        )

    zero = record(**dict.fromkeys(_CELL_FIELDS, F.lit(0).cast("long")))
    cells = F.transform(
        group_consecutive(F.sort_array(entries), "cell"),
        lambda run: F.aggregate(run, zero, add_entry),
    )
    return F.filter(cells, lambda cell: (cell["count"] != 0) | (cell["checks"] != 0))


def _decode_difference(old: Column, new: Column, width: Column) -> Column:
    """Decode the difference of two tables, peeling all pure cells each round; return null if cells remain."""

    def find_pure_digests(cells: Column, count: int) -> Column:
        pure_cells = F.filter(
            cells,
            lambda cell: (cell["count"] == count)
            & (cell["checks"] == F.xxhash64(cell["digests"])),
        )
        return F.array_distinct(pure_cells["digests"])

    def peel(state: Column, _: Column) -> Column:
        def remove_digests(digests: Column) -> Column:
            removed = digests["removed"]
            added = digests["added"]
            remaining = _sum_by_cell(
                F.concat(
                    state["cells"],
                    _build_cell_entries(removed, -1, width),
                    _build_cell_entries(added, 1, width),
                )
            )
            next_state = record(
                cells=remaining,
                removed=F.concat(state["removed"], removed),
                added=F.concat(state["added"], added),
                ended=F.lit(False),
            )
            is_stalled = F.size(removed) + F.size(added) == 0
            return F.when(is_stalled, state.withField("ended", F.lit(True))).otherwise(
                next_state
            )

        digests = record(
            removed=find_pure_digests(state["cells"], 1),
            added=find_pure_digests(state["cells"], -1),
        )
        return F.when(state["ended"], state).otherwise(let(digests, remove_digests))

    def decode(old_table: Column) -> Column:
        def finalize(state: Column) -> Column:
            n_old = (
                F.aggregate(
                    old_table["count"], F.lit(0.0), lambda acc, count: acc + count
                )
                / _NUM_HASHES
            )
            removed, added = state["removed"], state["added"]
            similarity = F.coalesce(
                F.try_divide(n_old - F.size(removed), n_old + F.size(added)), F.lit(1.0)
            )
            diff = F.struct(removed, added, width, similarity).cast(_DIFF_SCHEMA)
            return F.when(F.size(state["cells"]) == 0, diff)

        negated = F.transform(new, lambda cell: cell.withField("count", -cell["count"]))
        empty = F.array().cast("array<long>")
        init = record(
            cells=_sum_by_cell(F.concat(old_table, negated)),
            removed=empty,
            added=empty,
            ended=F.lit(False),
        )
        return F.aggregate(
            F.array_repeat(F.lit(0), _MAX_PEEL_ROUNDS), init, peel, finalize
        )

    return let(old, decode)
