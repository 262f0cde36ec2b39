"""Generate synthetic labelled pages for training when no labelled crawl is available.

Pages come from a grammar of common web layouts. The extractor uses only structural features, so the
text is a placeholder. Each page uses one of several styles: semantic tags, descriptive class names,
opaque class names, a table layout, or no container around the article. Any component may be omitted or
nested in redundant wrappers, and boilerplate can also appear inside the article.
"""

from __future__ import annotations

import random
import re
from collections.abc import Callable
from functools import partial

from farelake.llm.dom import LABEL_ATTRIBUTE

Part = Callable[[], str]

_MAIN = f' {LABEL_ATTRIBUTE}="yes"'
_NOT_MAIN = f' {LABEL_ATTRIBUTE}="no"'
_FILLER = "lorem ipsum dolor sit amet " * 200
# Per-page probabilities that a container gets (a semantic tag, a descriptive class name).
_STYLES = [(1, 1), (1, 1), (1, 0.6), (0.5, 0.8), (0, 1), (0, 0.5), (0, 0)]


def labelled_page(seed: int) -> str:
    """Generate a random HTML page with its main content marked by the label attribute."""
    return _Layout(seed).page()


def _wrap_in_divs(content: str, depth: int) -> str:
    return "<div>" * depth + content + "</div>" * depth


class _Layout:
    def __init__(self, seed: int) -> None:
        self._random = random.Random(seed)
        self._pick = self._random.choice
        self._semantic, self._telling = self._pick(_STYLES)
        self._paragraph = self._pick(["p"] * 7 + ["div"])
        self._wrappers = self._pick([0, 0, 0, 0, 1, 2])
        self._longest = self._pick([120, 400, 600, 900, 1500, 4000])

    def page(self) -> str:
        if self._chance(0.04):
            return f"<div{_MAIN}>{self._some(self._block, 1, 4)}</div>"
        top = [
            (0.6, self._header),
            (0.7, self._menu),
            (0.5, self._notice),
            (0.15, self._notice),
        ]
        bottom = [
            (0.2, self._form),
            (0.2, self._notice),
            (0.85, self._footer),
            (0.15, self._notice),
        ]
        self._random.shuffle(top)
        wrappers = (
            ["{}"] * 12
            + ["<div>{}</div>", '<div id="page">{}</div>'] * 2
            + ["<form>{}</form>"]
        )
        return self._pick(wrappers).format(
            self._maybe(*top, (1, self._columns), *bottom)
        )

    def _columns(self) -> str:
        article = (
            self._unboxed_article
            if self._paragraph == "p" and self._chance(0.12)
            else self._article
        )
        main_column = self._maybe(
            (0.15, self._links), (0.1, self._notice), (0.96, article)
        )
        main_column += self._maybe(
            (0.2, self._links), (0.25, self._teasers), (0.45, self._comments)
        )
        if self._chance(0.4):
            main_column = self._box("main", "main", main_column)
        columns = [
            self._maybe((0.2, self._sidebar)),
            main_column,
            self._maybe((0.4, self._sidebar)),
        ]
        if self._chance(0.12):
            return (
                "<table><tr>"
                + "".join(f"<td>{column}</td>" for column in columns)
                + "</tr></table>"
            )
        if self._chance(0.4):
            class_names = [
                "row",
                "row",
                "content",
                "content",
                "with-sidebar",
                "has-comments",
            ]
            return self._box("div", self._pick(class_names), "".join(columns))
        return "".join(columns)

    def _article(self) -> str:
        def render_section(title: str = "") -> str:
            return self._box("section", "part", title + self._passage()) + self._maybe(
                (0.4, self._intruder)
            )

        title = self._title()
        if self._chance(0.1):
            title, body = "", render_section(title) + self._some(render_section, 1, 3)
        else:
            body = (
                self._some(render_section, 2, 4)
                if self._chance(0.2)
                else self._passage()
            )
        if self._chance(0.25):
            body = self._box("div", "entry-content", body)
        if self._telling == 1:
            body += self._maybe((0.15, self._footer), (0.15, self._comments))
        if self._chance(0.1):
            return f"<div{_MAIN}>{title}</div>" + self._box(
                "article", "post", body, _MAIN
            )
        return self._box(
            "article", "post", title + self._maybe((0.08, self._intruder)) + body, _MAIN
        )

    def _unboxed_article(self) -> str:
        """Render an article without a container, as individually labelled siblings of the boilerplate."""
        blocks = [self._element("h1", 3, 100)(), self._prose()]
        blocks += (self._block() for _ in range(self._random.randrange(10)))
        elements = (block for block in blocks if block.startswith("<"))
        return "".join(
            block if _NOT_MAIN in block else re.sub(r"^<\w+", rf"\g<0>{_MAIN}", block)
            for block in elements
        )

    def _title(self) -> str:
        heading = self._element(self._pick(["h1"] * 5 + ["h2"]), 3, 100)
        title = self._maybe(
            (0.85, heading),
            (0.15, lambda: f'<p class="byline">{self._text(10, 50)}</p>'),
        )
        return (
            self._box("header", "entry-header", title)
            if title and self._chance(0.2)
            else title
        )

    def _passage(self) -> str:
        return self._prose() + self._some(self._block, 0, self._pick([1, 4, 8, 16]))

    def _block(self) -> str:
        def render_list_item() -> str:
            return f"<li>{self._text(5, 200)}{self._maybe((0.1, self._link))}</li>"

        def render_table_row() -> str:
            return f"<tr>{self._some(self._element('td', 1, 40), 2, 4)}</tr>"

        weights = {
            self._prose: 24,
            self._element("p", 1, 30): 3,
            self._element("h2", 5, 70): 3,
            self._element("pre", 20, 400): 1,
            lambda: f"<ul>{self._some(render_list_item, 2, 5)}</ul>": 2,
            lambda: f"<table>{self._some(render_table_row, 1, 4)}</table>": 0.7,
            lambda: f"<blockquote>{self._prose()}</blockquote>": 1,
            lambda: f"<figure><figcaption>{self._text(10, 120)}</figcaption></figure>": 1,
            lambda: f"{self._text(20, self._longest)}<hr>": 1,
            self._intruder: 2,
        }
        return self._random.choices(list(weights), list(weights.values()))[0]()

    def _prose(self) -> str:
        links = self._some(self._link, 1, 4) if self._chance(0.2) else ""
        text = self._text(self._longest // 12, self._longest)
        return _wrap_in_divs(
            f"<{self._paragraph}>{text}{links}</{self._paragraph}>", self._wrappers
        )

    def _intruder(self) -> str:
        """Render in-article boilerplate that is identifiable only by its tag, class name or links."""

        def render_ad() -> str:
            opening_tag = self._pick(
                ['div class="ad"', 'div class="x promo"', "aside", "div hidden"]
            )
            return (
                f"<{opening_tag}{_NOT_MAIN}>{self._blurb()}</{opening_tag.split()[0]}>"
            )

        def render_notice() -> str:
            return f'<p class="notice"{_NOT_MAIN}>{self._text(10, 300)}</p>'

        return self._pick(
            [render_ad] * 4 + [render_notice, self._links, self._menu, self._form]
        )()

    def _header(self) -> str:
        title_variants = [
            self._link,
            self._element("div", 5, 40),
            self._element("h1", 5, 30),
        ]
        site_title = self._pick([*title_variants, lambda: f"<h1>{self._link()}</h1>"])
        content = self._maybe(
            (1, site_title), (0.4, self._element("p", 15, 200)), (0.4, self._menu)
        )
        return self._box("header", "masthead", content)

    def _menu(self) -> str:
        items = self._some(lambda: f"<li>{self._link()}</li>", 1, 8)
        return self._box("nav", "menu", f"<ul>{items}</ul>", _NOT_MAIN)

    def _links(self) -> str:
        content = self._maybe((0.3, partial(self._text, 4, 12))) + self._some(
            self._link, 2, 7
        )
        return self._box(self._pick(["div", "nav"]), "share", content, _NOT_MAIN)

    def _notice(self) -> str:
        content = self._maybe((1, self._blurb), (0.25, self._element("button", 2, 12)))
        return self._box(
            "div", self._pick(["ad", "cookie-bar", "cookie-text"]), content
        )

    def _footer(self) -> str:
        content = self._maybe((0.3, self._menu), (1, self._blurb), (0.3, self._links))
        return self._box("footer", "footer", content, _NOT_MAIN)

    def _form(self) -> str:
        prompt = self._maybe((0.5, self._blurb), (0.5, self._element("label", 4, 40)))
        return f"<form{_NOT_MAIN}>{prompt}<input>{self._maybe((0.7, self._element('button', 2, 12)))}</form>"

    def _sidebar(self) -> str:
        def render_widget() -> str:
            content = self._pick([self._menu, self._menu, self._blurb, self._teasers])
            return self._maybe((0.6, self._element("h3", 5, 30)), (1, content))

        return self._box("aside", "sidebar", self._some(render_widget, 1, 3))

    def _teasers(self) -> str:
        def render_teaser() -> str:
            return self._box(
                "article",
                "card",
                f"<h3>{self._link()}</h3><p>{self._text(30, 200)}</p>",
            )

        return self._box("section", "related", self._some(render_teaser, 2, 4))

    def _comments(self) -> str:
        tag = self._pick(["div", "div", "li", "article"])
        nested = self._chance(0.5)
        author = self._pick(
            [self._link, self._element("div", 4, 30), partial(self._text, 4, 30), str]
        )
        paragraph = self._element("p", 20, self._pick([150, 400, 1200]))
        reply = self._pick([self._link, str])

        def render_comment() -> str:
            body = self._some(paragraph, 1, 2)
            return self._box(
                tag,
                "comment",
                author()
                + (self._box("div", "text", body) if nested else body)
                + reply(),
            )

        thread = partial(self._some, render_comment, 1, 7)
        content = self._maybe(
            (0.7, self._element("h3", 8, 20)), (1, thread), (0.3, self._form)
        )
        return self._box("section", "comments", content, _NOT_MAIN)

    def _blurb(self) -> str:
        text = self._text(8, 600 if self._telling == 1 else 250) + self._maybe(
            (0.35, self._link)
        )
        return self._pick(["{}", "<p>{}</p>"]).format(text)

    def _box(self, tag: str, class_name: str, content: str, label: str = "") -> str:
        tag = tag if tag == "li" or self._chance(self._semantic) else "div"
        needs_class = (
            tag in ("div", "section", "li")
            or class_name == "comment"
            or self._chance(0.3)
        )
        class_name = (
            class_name if self._chance(self._telling) else self._pick(["", "x1"])
        )
        content = _wrap_in_divs(content, self._pick([0] * 6 + [1, 2]))
        return f'<{tag} class="{class_name if needs_class else ""}"{label}>{content}</{tag}>'

    def _element(self, tag: str, min_length: int, max_length: int) -> Part:
        return lambda: f"<{tag}>{self._text(min_length, max_length)}</{tag}>"

    def _link(self) -> str:
        return f' <a href="/">{self._text(2, 45)}</a> '

    def _text(self, min_length: int, max_length: int) -> str:
        return _FILLER[
            : round(min_length * (max_length / min_length) ** self._random.random())
        ]

    def _some(self, part: Part, min_count: int, max_count: int) -> str:
        return "".join(
            part() for _ in range(self._random.randint(min_count, max_count))
        )

    def _maybe(self, *parts: tuple[float, Part]) -> str:
        """Render each part with its given probability and concatenate the results."""
        return "".join(
            part() for probability, part in parts if self._chance(probability)
        )

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
