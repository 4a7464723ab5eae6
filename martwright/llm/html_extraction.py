"""Main text extraction from web pages, using a decision tree to classify text blocks.

As in Kohlschütter et al., "Boilerplate Detection using Shallow Text Features" (2010), the features
are the word count and link density of a block and its two neighbours. These cannot distinguish a
user comment from an article paragraph, so the tree also uses features from the enclosing markup.
"""

from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import compress, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from martwright.llm.batches import map_texts
from martwright.llm.decision_tree import Tree, classify, fit_tree
from martwright.llm.documents import text_or_empty
from martwright.llm.html_blocks import (
    HEADING_TAGS,
    PROSE_TAGS,
    Block,
    parse_text_blocks,
)
from martwright.llm.labelled_pages import generate_labelled_pages

FEATURES = (
    "furniture_share",
    "article_standing",
    "link_density",
    "words",
    "previous_link_density",
    "previous_words",
    "next_link_density",
    "next_words",
    "is_heading",
    "is_prose",
    "container_weight",
)

_MAX_DEPTH = 8
_MIN_LEAF = 3

# For languages written without spaces, count one word per this many characters.
_MAX_WORD_CHARS = 12


def extract_main_text(pages: DataFrame, tree: Tree | None = None) -> DataFrame:
    """Add a `text` column with the blocks of the full `html` classified as main text, one per line.

    The default tree is trained on `generate_labelled_pages`. Pages that are null, empty or have no
    main text yield an empty string. Rows are processed independently, with no deduplication or
    shuffle. An existing `text` column is replaced, and all other columns are preserved.
    """
    tree = fit_block_tree(generate_labelled_pages()) if tree is None else tree

    def extract(html_batch: pa.Array) -> pa.Array:
        parsed_pages = [parse_text_blocks(html) for html in html_batch.to_pylist()]
        is_main = iter(classify(tree, _feature_matrix(parsed_pages)).tolist())
        filtered_pages = (
            compress(blocks, list(islice(is_main, len(blocks))))
            for blocks in parsed_pages
        )
        return pa.array(
            ["\n".join(block.text for block in page) for page in filtered_pages],
            pa.string(),
        )

    return pages.withColumn("text", map_texts("html", "string", lambda: extract))


def train_block_tree(labelled: DataFrame, max_pages: int = 2_000) -> Tree:
    """Train a tree on up to `max_pages` rows of `html` and its main `text`, sampled by hash."""
    pages = labelled.select(
        *(text_or_empty(name).alias(name) for name in ("html", "text"))
    )
    return fit_block_tree(
        pages.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    )


def fit_block_tree(pages: Iterable[tuple[str, str]]) -> Tree:
    """Fit a tree on (html, text) pairs. A block is main text if it matches a line of the text."""
    parsed_pages, labels = [], []
    for html, text in pages:
        parsed_pages.append(parse_text_blocks(html))
        lines = set(text.split("\n"))
        labels += (block.text in lines for block in parsed_pages[-1])
    return fit_tree(
        _feature_matrix(parsed_pages), np.array(labels, bool), _MAX_DEPTH, _MIN_LEAF
    )


def _feature_matrix(pages: Iterable[Sequence[Block]]) -> np.ndarray:
    rows = [row for blocks in pages for row in _extract_block_features(blocks)]
    return np.array(rows, np.float32).reshape(-1, len(FEATURES))


def _extract_block_features(blocks: Sequence[Block]) -> Iterable[tuple[float, ...]]:
    """Yield a row of `FEATURES` for each block of a page.

    `article_standing` is 1 inside article markup and -1 outside it, or 0 if the page has none.
    `container_weight` is the count of non-link, non-boilerplate words in the block's container,
    normalised by the maximum over all containers on the page.
    """
    shallow = [
        (
            block.link_density,
            max(block.text.count(" ") + 1, len(block.text) // _MAX_WORD_CHARS),
        )
        for block in blocks
    ]
    weights: Counter[int] = Counter()
    for block, (link_density, word_count) in zip(blocks, shallow):
        weights[block.container] += (
            word_count * (1 - link_density) * (1 - block.furniture_share)
        )
    max_weight = max([1, *weights.values()])
    has_article = any(
        block.article_share > 0.5 > block.link_density for block in blocks
    )
    pad = [(0.0, 0)]
    for block, current, previous, following in zip(
        blocks, shallow, pad + shallow, shallow[1:] + pad
    ):
        yield (
            block.furniture_share,
            has_article * (2 * block.article_share - 1),
            *current,
            *previous,
            *following,
            block.element in HEADING_TAGS,
            block.element in PROSE_TAGS,
            weights[block.container] / max_weight,
        )
