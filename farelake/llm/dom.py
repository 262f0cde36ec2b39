"""A lenient HTML parser that stores DOM nodes in flat arrays.

Nodes are block elements, with the text runs between block tags as leaves. Inline markup contributes
only link text lengths and hints. Scripts, styles, SVG graphics and comments are discarded.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np

# Block elements by kind. Custom elements are treated as "box", and all other tags as inline.
TAGS_BY_KIND = {
    "text": "",
    "box": "address center details div fieldset hgroup section",
    "paragraph": "blockquote p pre summary",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "list": "dl ol ul",
    "item": "dd dt li",
    "table": "table tbody tfoot thead tr",
    "cell": "caption td th",
    "figure": "figcaption figure",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "aside dialog footer menu nav",
    "form": "form",
    "control": "audio button canvas label legend object select svg template video",
}
# Keywords in class, id and role attributes that hint at an element's purpose.
WORDS_BY_HINT = {
    "content": "article articlebody body content entry main post prose story text",
    "header": "head header masthead top topbar",
    "furniture": (
        "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner bottom breadcrumb"
        " breadcrumbs colophon complementary consent contentinfo cookie cookies copyright dialog disclaimer"
        " foot footer gdpr legal login menu modal nav navbar navigation newsletter notice notification"
        " overlay pager pagination popular popup promo rail recommended related search share sharing side"
        " sidebar signup social sponsor sponsored subscribe tags teaser toolbar trending widget"
    ),
    "comments": "comment commentlist comments discussion disqus feedback replies reply respond responses",
    "hidden": "",
    "named": "",
}
KIND_IDS = {name: index for index, name in enumerate(TAGS_BY_KIND)}
HINT_FLAGS = {name: 1 << index for index, name in enumerate(WORDS_BY_HINT)}
# In labelled pages, this attribute marks whether an element's text is main text ("yes") or not ("no").
LABEL_ATTRIBUTE = "data-main"

_KIND_BY_TAG = {
    tag: KIND_IDS[name] for name, tags in TAGS_BY_KIND.items() for tag in tags.split()
}
_HINT_BY_WORD = {
    word: HINT_FLAGS[name]
    for name, words in WORDS_BY_HINT.items()
    for word in words.split()
}
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

_MARKUP = re.compile(
    r"""<(?: !-- .*? (?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe|noembed|noframes) (?=[\s/>]) .*? (?:</\1\s*>|\Z)
        | svg (?=[\s/>]) [^>]*+ (?: (?<=/) > | > (?: [^<]++ | <(?!/?svg) )*+ </svg\s*> )
        | (/?[a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+) (?:>|\Z)
        | [!?/] [^>]*+ >? )""",
    re.ASCII | re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([\w-]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A single <br> is treated as whitespace; a second consecutive one ends the block.
_LINE_BREAK = "\N{LINE SEPARATOR}"
_OVERLONG_REFERENCE = re.compile(r"&#[0-9]{100,};?")


@dataclass(frozen=True)
class Forest:
    """DOM nodes for a batch of pages, stored in document order.

    The subtree of node ``i`` spans indices ``i`` to ``end[i] - 1``. Each page has a root, which is
    its own parent. ``texts`` holds the contents of the text nodes in order.
    """

    parent: np.ndarray
    end: np.ndarray
    kind: np.ndarray
    hints: np.ndarray
    link_chars: np.ndarray
    inputs: np.ndarray
    label: np.ndarray
    texts: list[str]

    @classmethod
    def parse(cls, pages: Iterable[str]) -> Forest:
        """Parse full pages. Unclosed elements close with their parent; unmatched end tags are ignored."""
        builder = _ForestBuilder()
        for page in pages:
            builder.read(page)
        return cls(
            *np.array(builder.nodes, np.int64).reshape(-1, 7).T.copy(), builder.texts
        )

    def roots(self) -> np.ndarray:
        return np.flatnonzero(self.parent == np.arange(len(self.parent)))

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum integer ``values`` over each node's subtree."""
        prefix_sums = np.append(0, np.cumsum(values))
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors, including the node itself, for which ``mask`` is true."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest_above(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor for which ``mask`` is true, falling back to its root."""
        nearest = np.where(mask, np.arange(len(mask)), self.parent)
        while (nearest[nearest] != nearest).any():
            nearest = nearest[nearest]
        return nearest[self.parent]


class _ForestBuilder:
    """Converts tags and text into node rows matching the fields of :class:`Forest`."""

    _END, _INPUTS, _LABEL = 1, 5, 6

    def __init__(self) -> None:
        self.nodes: list[list[int]] = []
        self.texts: list[str] = []
        self._described = {"": (0, None)}

    def read(self, page: str) -> None:
        self._open, self._open_tags = [("", len(self.nodes))], Counter()
        self.nodes.append([len(self.nodes), 0, KIND_IDS["box"], 0, 0, 0, 0])
        self._run: list[str] = []
        self._run_hints = self._run_link_chars = self._link_depth = 0

        parts = _MARKUP.split(page.removeprefix("\N{BYTE ORDER MARK}"))
        for text, tag, attributes in zip(
            parts[::4], [*parts[2::4], None], [*parts[3::4], None], strict=True
        ):
            if text and (self._run or not text.isspace()):
                self._add_text(text)
            if tag:
                self._add_tag(tag.lower(), attributes)
        self._end_run()
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if "&" in text:
            text = html.unescape(
                _OVERLONG_REFERENCE.sub("\N{REPLACEMENT CHARACTER}", text)
            )
        self._run.append(text)
        if self._link_depth:
            self._run_link_chars += len(text)

    def _add_tag(self, tag: str, attributes: str) -> None:
        name = tag.lstrip("/")
        if name in _KIND_BY_TAG or "-" in name:
            self._end_run()
            if name == tag:
                self._start(name, attributes)
            elif self._open_tags[name]:
                while self._close() != name:
                    pass
        elif name == "a":
            self._link_depth = (
                len(self._open) if name == tag and "href" in attributes.lower() else 0
            )
        elif (
            name == "hr"
            or name == "br"
            and "".join(self._run[-2:]).rstrip(" \t\r\n").endswith(_LINE_BREAK)
        ):
            self._end_run()
        elif name == "br" and self._run:
            self._run.append(_LINE_BREAK)
        elif name == "input":
            self.nodes[self._open[-1][1]][self._INPUTS] += 1
        elif attributes and not self._run and name in ("span", "ins", "small"):
            self._run_hints |= self._describe(attributes)[0]

    def _start(self, tag: str, attributes: str) -> None:
        while (
            innermost := self._open[-1][0]
        ) == "p" or innermost in _IMPLIED_END_TAGS.get(tag, ()):
            self._close()
        hints, label = self._describe(
            f'class="{tag}" {attributes}' if "-" in tag else attributes
        )
        parent = self._open[-1][1]
        self._open.append((tag, len(self.nodes)))
        self._open_tags[tag] += 1
        label = self.nodes[parent][self._LABEL] if label is None else label
        self.nodes.append(
            [parent, 0, _KIND_BY_TAG.get(tag, KIND_IDS["box"]), hints, 0, 0, label]
        )

    def _close(self) -> str:
        tag, node = self._open.pop()
        self._open_tags[tag] -= 1
        self.nodes[node][self._END] = len(self.nodes)
        if self._link_depth > len(self._open):
            self._link_depth = 0
        return tag

    def _end_run(self) -> None:
        if self._run and (text := " ".join("".join(self._run).split())):
            parent = self._open[-1][1]
            link_chars = min(self._run_link_chars, len(text))
            label = self.nodes[parent][self._LABEL]
            self.nodes.append(
                [
                    parent,
                    len(self.nodes) + 1,
                    KIND_IDS["text"],
                    self._run_hints,
                    link_chars,
                    0,
                    label,
                ]
            )
            self.texts.append(text)
        self._run, self._run_hints, self._run_link_chars = [], 0, 0

    def _describe(self, attributes: str) -> tuple[int, int | None]:
        """Parse a tag's attributes into hint flags and an optional label, caching the result."""
        if attributes not in self._described:
            values = {
                name.lower(): value.strip("\"'")
                for name, value in _ATTRIBUTE.findall(attributes)
            }
            names = " ".join(
                values.get(name, "")
                for name in ("class", "id", "role", "itemprop", "aria-label")
            )
            hints = {
                _HINT_BY_WORD.get(word.lower(), HINT_FLAGS["named"])
                for word in _NAME_WORD.findall(names)
            }
            hidden_by_style = _HIDDEN_STYLE.search(values.get("style", ""))
            if (
                hidden_by_style
                or "hidden" in values
                or values.get("aria-hidden") == "true"
            ):
                hints.add(HINT_FLAGS["hidden"])
            self._described[attributes] = sum(hints), {"yes": 1, "no": 0}.get(
                values.get(LABEL_ATTRIBUTE)
            )
        return self._described[attributes]
