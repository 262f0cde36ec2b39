"""DOM node features for main text extraction. No feature depends on wording or on other pages."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from farelake.llm.dom import HINT_FLAGS, KIND_IDS, Forest


def node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with one row per feature and one column per node."""
    stats = _NodeStats(forest)
    return np.array(
        [*stats.markup(), *stats.density(), *stats.siblings(), *stats.position()],
        np.float32,
    )


class _NodeStats:
    """Statistics shared by several features, each stored as an array with one entry per node."""

    def __init__(self, forest: Forest) -> None:
        self.forest = forest
        self.parent = forest.parent
        self.own = np.arange(len(forest.parent))
        self.root = np.maximum.accumulate(
            np.where(self.parent == self.own, self.own, 0)
        )
        node_chars = np.zeros(len(self.own), np.int64)
        node_chars[self.are("text")] = list(map(len, forest.texts))
        self.chars = forest.below(node_chars)
        self.blocks = forest.below(self.are("text"))
        self.titles = forest.below(self.are("title"))
        self.link_share = forest.below(forest.link_chars) / np.maximum(self.chars, 1)

        # A form or "has-sidebar" element enclosing the title and most of the text is a page wrapper,
        # not boilerplate.
        self.content = self.hinted("content") | self.are("article", "main")
        self.furniture = self.hinted("furniture", "hidden") | self.are(
            "furniture", "form", "control"
        )
        has_most_text = (2 * self.chars > self.chars[self.root]) & ~self.are(
            "furniture"
        )
        has_content = (forest.below(self.content) > self.content) & ~self.hinted(
            "comments"
        )
        self.wraps_page = has_most_text & ((self.titles > 0) | has_content)
        self.set_aside = (
            forest.above((self.furniture | self.hinted("comments")) & ~self.wraps_page)
            > 0
        )

        # `holder` is a block's container: its nearest ancestor with other blocks, skipping any wrappers.
        # `core` is the page's main container: the one with the most non-boilerplate text.
        prose_chars = np.where(self.set_aside, 0, node_chars - forest.link_chars)
        self.prose = forest.below(prose_chars)
        self.holder = forest.nearest_above(
            (self.blocks > 1) | self.are("article", "main")
        )
        is_container_child = self.parent == self.holder
        self.outermost = np.where(
            is_container_child, self.own, forest.nearest_above(is_container_child)
        )
        self.held = np.bincount(self.holder, prose_chars, len(self.own))
        self.core = np.lexsort((-self.held, self.root))[self.root]
        self.leads_to_core = forest.below(self.own == self.core) > 0
        # `branch` is the ancestor at which a node diverges from the path from the root to the main container.
        self.branch = np.maximum.accumulate(
            np.where(self.leads_to_core[self.parent], self.own, 0)
        )

    def are(self, *kinds: str) -> np.ndarray:
        return np.logical_or.reduce(
            [self.forest.kind == KIND_IDS[kind] for kind in kinds]
        )

    def hinted(self, *hints: str) -> np.ndarray:
        return self.forest.hints & sum(HINT_FLAGS[hint] for hint in hints) > 0

    def markup(self) -> Iterator[np.ndarray]:
        """Yield tag and attribute hint indicators, and counts of ancestors with informative tags or hints."""
        kinds = np.where(
            self.are("text"), self.forest.kind[self.parent], self.forest.kind
        )
        yield from (
            kinds == kind_id for name, kind_id in KIND_IDS.items() if name != "text"
        )
        yield from (
            self.are("text"),
            *map(self.hinted, HINT_FLAGS),
            self.set_aside,
            self.wraps_page,
        )
        is_header = self.hinted("header") | self.are("header")
        yield from map(
            self.forest.above,
            (self.furniture, is_header, self.content, self.hinted("comments")),
        )
        yield from (
            self.forest.above(self.are(kind))
            for kind in ("article", "title", "list", "table")
        )

    def density(self) -> Iterator[np.ndarray]:
        """Yield subtree text, link, block and form field statistics for the node, its container and its branch."""
        form_fields = self.forest.below(self.forest.inputs + self.are("control"))
        chars_per_block = self.chars / np.maximum(self.blocks, 1)
        share_of_page = self.prose / np.maximum(self.prose[self.root], 1)
        for metric in (
            self.chars,
            self.link_share,
            chars_per_block,
            self.blocks,
            form_fields,
            self.titles,
            share_of_page,
        ):
            yield from (metric, metric[self.holder], metric[self.branch])
        yield from (
            self.chars / (self.forest.end - self.own),
            share_of_page[self.core],
            self.held[self.core],
        )
        yield self.held[self.holder] / np.maximum(self.held[self.core], 1)

    def siblings(self) -> Iterator[np.ndarray]:
        """Yield statistics for the adjacent and same-kind siblings of the node's outermost wrapper."""
        end = self.forest.end
        has_next = end < end[self.parent]
        next_sibling = np.where(has_next, end, self.own)
        prev_sibling = self.own.copy()
        prev_sibling[end[has_next]] = self.own[has_next]
        outermost = self.outermost
        for sibling in (prev_sibling[outermost], next_sibling[outermost]):
            yield from (self.chars[sibling], self.link_share[sibling])
        group_key = self.parent * len(KIND_IDS) + self.forest.kind
        group_size = np.bincount(group_key)[group_key]
        yield from (group_size[outermost], group_size[self.holder])
        yield np.bincount(group_key, self.chars)[group_key[outermost]] / np.maximum(
            self.chars[self.holder], 1
        )

    def position(self) -> Iterator[np.ndarray]:
        """Yield the node's depth and its position relative to the main container, title and end of the page."""
        forest = self.forest
        root = self.root
        core = self.core
        depth = forest.above(self.own >= 0)
        shared_depth = forest.above(self.leads_to_core)
        yield from (depth, depth - shared_depth, depth[core] - shared_depth)
        is_fork = np.bincount(self.parent, self.blocks > 0, len(self.own)) > 1
        shared_fork_depth = forest.above(is_fork & self.leads_to_core)
        fork_depth = forest.above(is_fork)
        yield from (
            fork_depth - shared_fork_depth,
            fork_depth[core] - shared_fork_depth,
        )
        yield self.link_share[self.parent[self.branch]]
        shared_content = forest.above(self.content & self.leads_to_core)
        yield from (shared_content, forest.above(self.content)[core] - shared_content)
        yield from (
            forest.below(self.content)[root],
            forest.kind[self.branch] == forest.kind[core],
        )

        block_idx = np.cumsum(self.are("text")) - self.are("text")
        yield from (
            block_idx - block_idx[core],
            block_idx[root] + self.blocks[root] - block_idx - self.blocks,
        )
        cumulative_titles = np.cumsum(self.are("title"))
        yield from (cumulative_titles - cumulative_titles[root], self.titles[root])
        yield self.titles[self.parent[self.branch]] - self.titles[core]
