"""Exact and fuzzy line deduplication across a corpus.

Near-duplicates are found with a deletion-neighbourhood join. A variant of a line is produced by
deleting zero or one character at each of `max_edits` marked positions. Two lines are within that
edit distance if and only if they share a variant, including its marks. All lines with a given
variant are therefore close to the earliest one and are compared only with it, not pairwise.

Generating variants costs one row per character, so lines that cannot match are filtered out
first: of the `max_edits + 1` segments of a shared variant, one must appear intact in both lines.

Only built-in Spark functions are used.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    left,
    length,
    levenshtein,
    lit,
    log2,
    monotonically_increasing_id,
    posexplode,
    right,
    sequence,
    split,
    sqrt,
    struct,
    substr,
    substring,
    transform,
    when,
    xxhash64,
)

from martwright.llm.documents import document_key, text_or_empty, hash128, join_results
from martwright.llm.expressions import let
from martwright.operators.sizing import broadcast_if_small
from martwright.operators.skew import lookup_join
from martwright.operators.unions import union_by_name
from martwright.storage.workspace import Scratch, materialize


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 1,
    min_fuzzy_chars: int = 20,
    output: str = "n_removed",
) -> DataFrame:
    """Remove from `text` every line within `max_edits` character edits of an earlier line.

    Lines are ordered by `doc_id` (nulls last), then by position in the text. The earlier line may
    itself be removed. Leading and trailing spaces, tabs and carriage returns are ignored, blank
    lines are always kept, and lines shorter than `min_fuzzy_chars` must match exactly. There is no
    length limit; a candidate line of n characters generates about n ** max_edits variants.

    All rows and columns are returned, with the number of removed lines in `output`, replacing any
    column of that name. Null text stays null. Rows with the same id and text count as one document
    and get the same result; different texts with the same id are ordered by hash.
    """
    if max_edits < 0 or min_fuzzy_chars <= max_edits:
        raise ValueError("max_edits must be at least 0 and below min_fuzzy_chars")
    with Scratch(docs.sparkSession) as scratch:
        lines = scratch.keep(_hash_lines(docs, max_edits, min_fuzzy_chars))
        duplicates = _find_exact_duplicates(lines, scratch)
        if max_edits:
            candidates = _attach_line_text(
                _find_candidates(lines, max_edits, scratch), docs, scratch
            )
            duplicates = union_by_name(
                duplicates, _find_near_duplicates(candidates, max_edits, scratch)
            )
        duplicates = materialize(
            duplicates.groupBy("place.doc").agg(
                collect_set("place.line_no").alias("line_nos")
            )
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        line_nos = result["line_nos"]
        deduped_text = let(
            _split_lines(), lambda lines: _join_lines_excluding(lines, line_nos)
        )
        return {
            "text": when(line_nos.isNull(), col("text").cast("string")).otherwise(
                deduped_text
            ),
            output: coalesce(array_size(line_nos), lit(0)).cast("long"),
        }

    return join_results(docs, document_key(), duplicates, build_output_columns)


def _split_lines() -> Column:
    return split(text_or_empty(), "\n")


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(" \t\r"))


def _join_lines_excluding(lines: Column, line_nos: Column) -> Column:
    retained_line_nos = array_except(sequence(lit(0), F.size(lines) - 1), line_nos)
    return array_join(
        transform(retained_line_nos, lambda line_no: lines[line_no]), "\n"
    )


def _segment_alignments(max_edits: int) -> list[tuple[int, int, int]]:
    """List the valid (total deletions, segment index, deletions before the segment) tuples."""
    return [
        (deletions, segment, shift)
        for deletions in range(max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(deletions + 1)
        if (segment > 0 or shift == 0) and (segment < max_edits or shift == deletions)
    ]


def _hash_lines(docs: DataFrame, max_edits: int, min_fuzzy_chars: int) -> DataFrame:
    """Return each non-blank line's position (`place`) and its `content` and `segments` hashes."""
    line, chars = col("line"), col("chars")

    def hash_segment(deletions: int, segment: int, shift: int) -> Column:
        size = chars - deletions
        start, end = (
            (size.cast("long") * n / (max_edits + 1)).cast("int")
            for n in (segment, segment + 1)
        )
        return xxhash64(
            size, lit(segment), substring(line, start + shift + 1, end - start)
        )

    segments = array(
        *(hash_segment(*alignment) for alignment in _segment_alignments(max_edits))
    )
    return (
        docs.select(document_key().alias("doc"), _split_lines().alias("lines"))
        .select(
            "doc", posexplode(transform("lines", _trim_line)).alias("line_no", "line")
        )
        .where(line != "")
        .withColumn("chars", length(line))
        .select(
            struct("doc", "line_no").alias("place"),
            hash128(line).alias("content"),
            when(chars >= min_fuzzy_chars, segments).alias("segments"),
        )
    )


def _find_exact_duplicates(lines: DataFrame, scratch: Scratch) -> DataFrame:
    duplicate_groups = scratch.keep(
        lines.groupBy("content")
        .agg(F.min("place").alias("first"), count("*").alias("copies"))
        .where(col("copies") > 1)
    )
    occurrences = lookup_join(
        lines.select("content", "place"), duplicate_groups, ["content"]
    )
    return occurrences.where(col("place") != col("first")).select("place")


def _find_candidates(lines: DataFrame, max_edits: int, scratch: Scratch) -> DataFrame:
    """Return the distinct lines that share a segment, with a `rank` ordered by first `place`.

    `deletions` lists the deletion counts for which the line needs variants generated.
    """
    segments = lines.select(
        "content", "place", posexplode("segments").alias("nth", "segment")
    )
    shared_segments = scratch.keep(
        segments.groupBy("segment")
        .agg((F.min("content.high") != F.max("content.high")).alias("is_shared"))
        .where("is_shared")
        .select("segment")
    )
    deletions = lit([alignment[0] for alignment in _segment_alignments(max_edits)])[
        col("nth")
    ]
    return (
        lookup_join(segments, shared_segments, ["segment"])
        .groupBy("content")
        .agg(F.min("place").alias("place"), collect_set(deletions).alias("deletions"))
        .orderBy("place")
        .select(monotonically_increasing_id().alias("rank"), "place", "deletions")
    )


def _attach_line_text(
    candidates: DataFrame, docs: DataFrame, scratch: Scratch
) -> DataFrame:
    candidates_by_doc = scratch.keep(
        scratch.keep(candidates)
        .groupBy("place.doc")
        .agg(collect_list(struct("*")).alias("own"))
    )

    def add_line_field(lines: Column) -> Column:
        return transform(
            "own",
            lambda row: row.withField(
                "line", _trim_line(lines[row["place"]["line_no"]])
            ),
        )

    return scratch.keep(
        docs.select(document_key().alias("doc"), "text")
        .join(broadcast_if_small(candidates_by_doc), "doc")
        .select(inline(let(_split_lines(), add_line_field)))
        .dropDuplicates(["rank"])
    )


def _find_near_duplicates(
    candidates: DataFrame, max_edits: int, scratch: Scratch
) -> DataFrame:
    # A variant has at most one line per choice of deleted characters, so there are no hot keys.
    variants = _generate_deletion_variants(candidates, max_edits)
    earliest = scratch.keep(
        variants.groupBy("variant")
        .agg(F.min("rank").alias("earlier"), F.max("rank").alias("latest"))
        .where(col("earlier") < col("latest"))
    )
    pairs = scratch.keep(
        variants.join(broadcast_if_small(earliest), "variant")
        .where(col("earlier") < col("rank"))
        .select("rank", "earlier")
        .distinct()
    )
    originals = candidates.select(
        col("rank").alias("earlier"), col("line").alias("original")
    )
    return (
        lookup_join(pairs, originals, ["earlier"])
        .join(candidates, "rank")
        .where(_within_edit_distance(col("line"), col("original"), max_edits))
        .select("place")
    )


def _generate_deletion_variants(candidates: DataFrame, max_edits: int) -> DataFrame:
    """Generate the `variant` hashes for each `rank`.

    Edit positions are marked from left to right. `head` hashes the text before the latest mark,
    `rest` is the text after it, and `due` counts the remaining deletions.
    """
    rest, due, at, skip = (col(name) for name in ("rest", "due", "at", "skip"))
    partial_variants = candidates.select(
        "rank",
        lit(0).cast("long").alias("head"),
        col("line").alias("rest"),
        explode("deletions").alias("due"),
    )
    for edits_left in range(max_edits - 1, 0, -1):
        partial_variants = (
            partial_variants.withColumn("skip", explode(lit([0, 1])))
            .where((due - skip).between(0, edits_left))
            .withColumn("at", explode(sequence(lit(0), length(rest) - due)))
            .select(
                "rank",
                xxhash64("head", at, left(rest, at)).alias("head"),
                substr(rest, at + skip + 1).alias("rest"),
                (due - skip).alias("due"),
            )
        )

    # Enumerate the last edit position in windows, hashing the text outside each window once. This
    # is O(n ** 1.5) for n characters, versus O(n ** 2) for hashing each variant in full.
    size, width, start, window = (
        col(name) for name in ("size", "width", "start", "window")
    )
    context = left(rest, start), substr(rest, start + width + due + 1)
    variant = xxhash64("head", at, left(window, at), substr(window, at + due + 1))
    return (
        partial_variants.withColumn("size", length(rest) - due)
        .withColumn("width", sqrt(size).cast("int") + 1)
        .withColumn("start", explode(sequence(lit(0), size, width)))
        .select(
            "rank",
            "due",
            xxhash64("head", size, start, *context).alias("head"),
            substr(rest, start + 1, width + due).alias("window"),
            least(width - 1, size - start).alias("last"),
        )
        .withColumn("at", explode(sequence(lit(0), "last")))
        .select("rank", variant.alias("variant"))
    )


def _within_edit_distance(a: Column, b: Column, max_edits: int) -> Column:
    """Check whether two strings are within `max_edits`, skipping their common prefix and suffix."""
    min_length = least(length(a), length(b))

    def common_affix_length(
        affix: Callable[[Column, Column], Column], limit: Column
    ) -> Column:
        def extend_match(acc: Column, power: Column) -> Column:
            size = acc + F.pow(2, power).cast("int")
            return when(
                (size <= limit) & (affix(a, size) == affix(b, size)), size
            ).otherwise(acc)

        return aggregate(
            sequence(log2(min_length).cast("int"), lit(0)), lit(0), extend_match
        )

    def edit_distance(prefix: Column, suffix: Column) -> Column:
        trimmed = (
            substr(text, prefix + 1, length(text) - prefix - suffix) for text in (a, b)
        )
        return levenshtein(*trimmed, max_edits)

    return 0 <= let(
        common_affix_length(left, min_length),
        lambda prefix: let(
            common_affix_length(right, min_length - prefix),
            lambda suffix: edit_distance(prefix, suffix),
        ),
    )
