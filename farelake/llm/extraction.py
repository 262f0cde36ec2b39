"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees.

The model predicts each node's log odds of containing main text. Independent predictions can be
inconsistent, such as keeping a paragraph inside a dropped sidebar, so they are decoded jointly: the
selection maximizes the total log odds, subject to every selected node's parent also being selected.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import cache
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelake.llm.batches import sanitize_text, text_slices
from farelake.llm.boosting import BoostedTrees
from farelake.llm.dom import KIND_IDS, Forest
from farelake.llm.dom_features import node_features
from farelake.llm.layouts import labelled_page


def extract(
    pages: DataFrame, model: BoostedTrees | None = None, *, html_col: str = "html"
) -> DataFrame:
    """Add or replace a ``text`` column with the main text extracted from each row's full HTML.

    Character references are decoded, whitespace within a block is collapsed to one space, and blocks
    are joined in document order with a blank line. Null, empty and boilerplate-only pages produce an
    empty string. Malformed markup is parsed on a best-effort basis. Rows are processed independently
    without a shuffle, so duplicate rows produce the same text. Nodes with even odds are dropped. The
    default model is :func:`layout_model`.
    """
    classifier = model or layout_model()

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        batches = (
            extract_main_texts(html[rows].to_pylist(), classifier)
            for rows in text_slices(html)
        )
        return pa.concat_arrays(
            [pa.array(batch, pa.string()) for batch in ([], *batches)]
        )

    return pages.withColumn("text", main_text(sanitize_text(html_col)))


def fit(
    labelled_df: DataFrame, *, max_pages: int = 2_000, html_col: str = "html"
) -> BoostedTrees:
    """Train a model on up to ``max_pages`` pages sampled by hash, with main text marked ``data-main="yes"``."""
    sample_df = (
        labelled_df.select(sanitize_text(html_col).alias("html"))
        .orderBy(F.xxhash64("html"))
        .limit(max_pages)
    )
    return _fit(row.html for row in sample_df.collect())


@cache
def layout_model(pages: int = 2_000) -> BoostedTrees:
    """Train a model on the given number of pages from :mod:`farelake.llm.layouts`. Takes a few seconds."""
    return _fit(map(labelled_page, range(pages)))


def extract_main_texts(pages: Iterable[str], model: BoostedTrees) -> list[str]:
    """Extract the main text of each page in a small batch."""
    forest = Forest.parse(pages)
    selected = decode(forest.parent, model.log_odds(node_features(forest)))
    roots = forest.roots()
    leaves = np.flatnonzero(forest.kind == KIND_IDS["text"])
    blocks_by_page: list[list[str]] = [[] for _ in roots]
    page_text_pairs = zip(
        (np.searchsorted(roots, leaves) - 1).tolist(), forest.texts, strict=True
    )
    for page_idx, text in compress(page_text_pairs, selected[leaves].tolist()):
        blocks_by_page[page_idx].append(text)
    return ["\n\n".join(texts) for texts in blocks_by_page]


def decode(parent: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log odds while including every selected node's parent."""
    parents = parent.tolist()
    gains = log_odds.tolist()
    for node in reversed(range(len(parents))):
        if gains[node] > 0 and parents[node] != node:
            gains[parents[node]] += gains[node]
    selected = [gain > 0 for gain in gains]
    for node, parent_node in enumerate(parents):
        selected[node] = selected[node] and selected[parent_node]
    return np.array(selected, bool)


def _fit(pages: Iterable[str]) -> BoostedTrees:
    forest = Forest.parse(pages)
    has_main_text = (
        forest.below((forest.kind == KIND_IDS["text"]) & (forest.label == 1)) > 0
    )
    if has_main_text.all() or not has_main_text.any():
        raise ValueError("the pages must have both main text and other text")
    return BoostedTrees.fit(node_features(forest), has_main_text)
