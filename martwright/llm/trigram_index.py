"""An inverted index from trigrams to documents, using only Spark built-in functions.

Posting lists are bitmaps split into blocks of 64 document ids. This spreads a very common trigram
across all tasks, and lets intersections and unions process 64 documents at a time. Rows with the
same id share a bit, which can only add false positives.
"""

import re
from collections.abc import Collection, Iterator, Mapping
from functools import reduce
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    explode,
    length,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    try_element_at,
    xxhash64,
)

from martwright.llm.documents import text_or_empty
from martwright.llm.trigram_query import Query, rarity

# Long texts are indexed in overlapping windows to bound the size of the trigram arrays.
_WINDOW_CHARS = 256 * 1024


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build one row per lowercase `trigram` and `block`, with a bitmap of the `docs` containing it.

    If `trigrams` is given, only those are indexed; they must be printable ASCII, as in any `Query`.
    Otherwise, a full index is built, which can be stored and queried for any pattern later.
    """
    patterns = (
        ["(?s)(?=(...))"] if trigrams is None else _build_trigram_patterns(trigrams)
    )
    text = text_or_empty()
    windows = transform(
        sequence(lit(1), length(text) + 1, lit(_WINDOW_CHARS)),
        lambda start: substring(text, start, _WINDOW_CHARS + 2),
    )
    matches = (regexp_extract_all("window", lit(pattern)) for pattern in patterns)
    window_trigrams = array_distinct(concat(array().cast("array<string>"), *matches))
    return (
        docs.select(
            posting_block().alias("block"),
            _doc_bitmask().alias("bit"),
            explode(windows).alias("window"),
        )
        .select("block", "bit", explode(window_trigrams).alias("trigram"))
        .groupBy(lower("trigram").alias("trigram"), "block")
        .agg(bit_or("bit").alias("docs"))
    )


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each `block` that has candidates, with a bitmap column named after each query."""
    trigrams = sorted(set().union(*(query.trigrams() for query in queries.values())))

    def build_bitmap(query: Query | str) -> Column:
        if isinstance(query, str):
            return coalesce(try_element_at("postings", lit(query)), lit(0))
        if query.needs_all:
            return reduce(
                lambda acc, bitmap: acc.bitwiseAND(bitmap),
                map(build_bitmap, query.parts),
            )
        return reduce(
            lambda acc, bitmap: acc.bitwiseOR(bitmap), map(build_bitmap, query.parts)
        )

    return (
        index.where(col("trigram").isin(trigrams))
        .groupBy("block")
        .agg(
            map_from_entries(collect_list(struct("trigram", "docs"))).alias("postings")
        )
        .select(
            "block",
            *(build_bitmap(query).alias(name) for name, query in queries.items()),
        )
        .where(exists(array(*queries), lambda bitmap: bitmap != 0))
    )


def posting_block() -> Column:
    """Return the block that holds a document's postings."""
    return shiftright(_doc_number(), 6)


def is_in_bitmap(bitmap: Column) -> Column:
    """Check whether a document's bit is set in a bitmap for its block. Null is treated as empty."""
    return coalesce(bitmap, lit(0)).bitwiseAND(_doc_bitmask()) != 0


def _doc_number() -> Column:
    return coalesce(col("doc_id").cast("long"), xxhash64(text_or_empty()))


def _doc_bitmask() -> Column:
    return call_function(
        "shiftleft", lit(1).cast("long"), _doc_number().bitwiseAND(63).cast("int")
    )


def _build_trigram_patterns(trigrams: Collection[str]) -> Iterator[str]:
    """Yield case-insensitive regexes that together capture every trigram occurrence in group 1.

    Each regex scans for a trigram's rarest character before applying lookarounds. There is one
    regex per position of that character, so overlapping trigrams are all found.
    """

    def find_rarest_position(trigram: str) -> int:
        return trigram.index(max(trigram, key=rarity))

    for position in range(3):
        if group := sorted(
            trigram for trigram in trigrams if find_rarest_position(trigram) == position
        ):
            rare_chars = "".join(sorted({trigram[position] for trigram in group}))
            lookbehind = (
                f"(?=((?i:{_build_trie_pattern(group)})))[ -~]{{{position + 1}}}"
            )
            yield f"[{re.escape(rare_chars + rare_chars.upper())}](?<={lookbehind})"


def _build_trie_pattern(strings: list[str]) -> str:
    """Build a regex for sorted, equal-length strings that tests each common prefix only once."""
    if strings == [""]:
        return ""
    branches = (
        re.escape(first_char) + _build_trie_pattern([text[1:] for text in group])
        for first_char, group in groupby(strings, key=lambda text: text[0])
    )
    return f"(?:{'|'.join(branches)})"
