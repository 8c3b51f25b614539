"""Generate labelled training pages from an unlabelled crawl.

Pages with a single article element are labelled from their markup. A model trained only on those would
overfit to that tag, so their paragraphs are also rendered into synthetic layouts: with class names in
place of semantic tags, with no hints at all, and with boilerplate around and inside the article.
"""

import random
from collections.abc import Callable, Sequence
from html import escape
from typing import NamedTuple

from epimart.llm.html_blocks import CONTENT, FURNITURE, extract_leaf_blocks

# Fallback for when the sampled pages contain no text.
_PLACEHOLDER = "Lorem ipsum dolor sit amet, consectetur adipiscing elit, sed do eiusmod tempor incididunt."


class LabelledPage(NamedTuple):
    """A page's HTML and the text of each block in its article."""

    html: str
    paragraphs: list[str]


def label_by_markup(html: str) -> LabelledPage:
    """Label article blocks from the page's tags. No blocks are labelled unless it has exactly one article element."""
    if html.lower().count("<article") != 1:
        return LabelledPage(html, [])
    paragraphs = [
        text
        for text, element, _ in extract_leaf_blocks(html)
        if "article" in element.tags
        and FURNITURE not in element.hints
        and (element.hints[-1] == CONTENT or element.tag == "h1")
    ]
    return LabelledPage(html, paragraphs)


def generate_labelled_pages(
    pages: Sequence[str], num_layouts: int, seed: int = 0
) -> list[LabelledPage]:
    """Return the pages that can be labelled from markup, plus `num_layouts` synthetic pages built from their text."""
    labelled = [page for page in map(label_by_markup, pages) if page.paragraphs]
    texts = [paragraph for page in labelled for paragraph in page.paragraphs]
    texts = texts or [
        block.text
        for html in pages
        for block in extract_leaf_blocks(html)
        if not block.link_share
    ]
    rng = random.Random(seed)
    return labelled + [
        _SyntheticLayout(texts or [_PLACEHOLDER], rng).page()
        for _ in range(num_layouts)
    ]


class _SyntheticLayout:
    """Builder for one random page. Its style selects the markup hints: semantic tags, class names or none."""

    def __init__(self, texts: Sequence[str], rng: random.Random):
        self._prose, self._chance = texts, rng
        self._style = rng.choice(("tags", "tags", "classes", "classes", "bare"))
        self._box = rng.choices(("<div>", '<div class="box">'), (5, 1))[0]
        self._paragraphs: list[str] = []

    def page(self) -> LabelledPage:
        article_weights = {
            self._article: 20,
            self._article_in_pieces: 3,
            self._stub: int(self._style != "bare"),
        }
        article = self._some(
            0.97,
            *self._chance.choices(
                list(article_weights), list(article_weights.values())
            ),
        )
        original_style, self._style = self._style, self._chance.choice(
            (self._style, self._style, "bare")
        )
        before = self._some(0.6, self._notice, self._masthead, self._menu)
        after = self._some(
            0.4, self._comments, self._teasers, self._sidebar, self._notice
        )
        after += self._some(0.1, self._announced_comments)
        columns = (self._some(0.3, self._sidebar), article, after)
        footer = self._some(0.8, self._footer)
        self._style = original_style
        layout_weights = {
            "".join(columns): 8,
            self._part("main", "content", "".join(columns)): 6,
            f"<table><tr><td>{'<td>'.join(columns)}<tr><td>{self._other(8)}</table>": 2,
            f'<div class="sidebar-layout">{"".join(columns)}</div>': 1,
        }
        (body,) = self._chance.choices(
            list(layout_weights), list(layout_weights.values())
        )
        return LabelledPage(before + body + footer, self._paragraphs)

    def _article(self) -> str:
        tag = self._chance.choices(("h1", "h2", "div", None), (8, 1, 1, 1))[0]
        title = f"<{tag}>{self._main(10)}</{tag}>" if tag else ""
        if tag == "h1" and self._style != "bare" and self._chance.random() < 0.25:
            title = self._part(
                "header", "entry-header", f"{title}<p>{self._other(4)}</p>"
            )
        weights = {
            self._paragraph: 30,
            self._heading: 2,
            self._list: 1,
            self._quote: 1,
            self._table: 1,
        }
        weights[self._menu if self._style == "bare" else self._notice] = 2
        builders = self._chance.choices(
            list(weights), list(weights.values()), k=self._chance.randint(0, 12)
        )
        wrapper = self._chance.choices(
            ("{}", "<div>{}</div>", "<section>{}</section>"), (10, 1, 1)
        )[0]
        body = "".join(
            (wrapper if tag == "h1" else "{}").format(build())
            for build in (self._paragraph, *builders)
        )
        suffix = (
            ""
            if self._style == "bare"
            else self._some(0.2, self._menu, self._comments, self._footer)
        )
        suffix += self._some(0.1, self._announced_comments)
        inner_html = title + self._chance.choice((body, f"<div>{body}</div>")) + suffix
        omit_hints = self._style == "classes" and self._chance.random() < 0.3
        return (
            f"<div>{inner_html}</div>"
            if omit_hints
            else self._part("article", "post", inner_html)
        )

    def _article_in_pieces(self) -> str:
        sections = []
        title = self._some(0.5, lambda: f"<h1>{self._main(10)}</h1>")
        for _ in range(self._chance.randint(2, 4)):
            paragraphs = "".join(
                self._paragraph() for _ in range(self._chance.randint(1, 3))
            )
            sections.append(f'<div class="piece">{title}{paragraphs}</div>')
            title = ""
        return self._some(0.5, lambda: f'<div class="ad">{self._other(15)}</div>').join(
            sections
        )

    def _stub(self) -> str:
        return self._part("article", "post", f"<p>{self._main(5)}</p>")

    def _paragraph(self) -> str:
        tag = self._chance.choices(("p", "div", "pre"), (20, 2, 1))[0]
        first, space, rest = self._main().partition(" ")
        if rest and self._chance.random() < 0.15:
            first = f'<a href="/">{first}</a>'
        return f"<{tag}>{first}{space}{rest}</{tag}>"

    def _heading(self) -> str:
        level = self._chance.randint(2, 4)
        return f"<h{level}>{self._main(6)}</h{level}>{self._paragraph()}"

    def _list(self) -> str:
        return f"<ul><li>{self._main(12)}<li>{self._main(12)}<li>{self._main(12)}</ul>"

    def _quote(self) -> str:
        return f"<blockquote>{self._paragraph()}</blockquote>"

    def _table(self) -> str:
        return f"<table><tr><th>{self._main(3)}<td>{self._main(5)}<td>{self._main(5)}</table>"

    def _masthead(self) -> str:
        tag = self._chance.choice(("h1", "p", "div", "b"))
        return self._part(
            "header",
            "header",
            f"<{tag}>{self._other(10)}</{tag}>{self._some(0.5, self._menu)}",
        )

    def _menu(self) -> str:
        links = [
            f'<a href="/">{self._other(5)}</a>'
            for _ in range(self._chance.randint(2, 5))
        ]
        list_html = f"<ul><li>{'<li>'.join(links)}</ul>"
        return self._part(
            "nav", "menu", self._chance.choice((list_html, " | ".join(links)))
        )

    def _notice(self) -> str:
        text = self._other(25)
        return self._part(
            self._chance.choice(("aside", "form")),
            "ad",
            self._chance.choice((text, f"<p>{text}")),
        )

    def _sidebar(self) -> str:
        inner_html = self._caption() + self._menu() + self._notice()
        if self._style != "bare" and self._chance.random() < 0.5:
            inner_html = "".join(
                f"<p>{self._other(200)}</p>" for _ in range(self._chance.randint(1, 5))
            )
        return self._part("aside", "sidebar", inner_html)

    def _teasers(self) -> str:
        teasers = (
            f'<h3><a href="/">{self._other(8)}</a></h3><p>{self._other(60)}</p>'
            for _ in range(2)
        )
        return self._part(
            "div",
            "related",
            "".join(self._part("article", "post", teaser) for teaser in teasers),
        )

    def _comments(self) -> str:
        comments = (
            f'<div><p><a href="/">{self._other(2)}</a></p>{self._comment_text()}</div>'
            for _ in range(self._chance.randint(1, 4))
        )
        return self._part("div", "comments", self._caption() + "".join(comments))

    def _announced_comments(self) -> str:
        """Build a comment section identifiable only by its heading."""
        level = self._chance.randint(2, 4)
        wrapper = self._chance.choice(("{}", "<div>{}</div>"))
        comments = [
            wrapper.format(self._comment_text())
            for _ in range(self._chance.randint(2, 4))
        ]
        return f"<div><h{level}>{len(comments)} comments</h{level}>{''.join(comments)}</div>"

    def _caption(self) -> str:
        level = self._chance.randint(2, 4)
        return f"<h{level}>{self._other(3)}</h{level}>"

    def _comment_text(self) -> str:
        text = f"<p>{self._other(200)}</p>"
        return self._chance.choice((text, text, self._part("article", "content", text)))

    def _footer(self) -> str:
        return self._part(
            "footer",
            "footer",
            f"{self._some(0.5, self._menu)}<p>&copy; {self._other(15)}</p>",
        )

    def _part(self, tag: str, css_class: str, body: str) -> str:
        if self._style == "tags" and tag != "div":
            return f"<{tag}>{body}</{tag}>"
        return (
            f"{self._box}{body}</div>"
            if self._style == "bare"
            else f'<div class="{css_class}">{body}</div>'
        )

    def _some(self, probability: float, *builders: Callable[[], str]) -> str:
        return "".join(
            build() for build in builders if self._chance.random() < probability
        )

    def _main(self, max_words: int | None = None) -> str:
        self._paragraphs.append(self._words(max_words))
        return escape(self._paragraphs[-1])

    def _other(self, max_words: int) -> str:
        """Return boilerplate text, prefixed with an invisible word joiner so it never equals an article paragraph."""
        return "\N{WORD JOINER}" + escape(self._words(max_words))

    def _words(self, max_words: int | None) -> str:
        words = self._chance.choice(self._prose).split(" ")
        return " ".join(words[: max_words and self._chance.randint(1, max_words)])
