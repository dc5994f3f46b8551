"""Generate synthetic labelled pages in common web layouts for training the extractor.

Hand-labelled pages are scarce, and labels derived from a crawl's landmark tags only cover sites
with semantic markup. To help the model generalize, these pages mix landmark tags, named `div`s,
opaque class names and table layouts, with boilerplate both around and inside the article. The text
is random filler.
"""

import random
from collections.abc import Callable, Iterator
from typing import NamedTuple

# Maps each page section to its landmark tag and common class names.
_PAGE_SECTIONS = {
    "header": ("header", ("site-header", "masthead", "topbar")),
    "menu": ("nav", ("menu", "navbar", "main-nav", "breadcrumbs")),
    "notice": ("div", ("cookie-notice", "consent", "alert", "modal")),
    "advert": ("div", ("ad", "advert", "sponsored", "promo", "banner")),
    "sidebar": ("aside", ("sidebar", "widget", "related-posts")),
    "form": ("form", ("newsletter", "signup", "search")),
    "share": ("div", ("share", "social-links", "pagination")),
    "comments": ("section", ("comments", "discussion", "replies")),
    "comment": ("article", ("comment", "reply")),
    "comment text": ("div", ("text", "content", "comment-body")),
    "footer": ("footer", ("footer", "site-footer", "copyright")),
    "main": ("main", ("main", "content", "page")),
    "article": ("article", ("post", "entry-content", "story", "article-body")),
}
_STYLES = ("landmarks", "names", "mixed", "mixed", "anonymous", "table")
_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeiou"]


class LabelledPage(NamedTuple):
    """An HTML page and its expected `main_text`, with one line per main content block, in order."""

    html: str
    main_text: str


class _LayoutGenerator:
    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._style = _STYLES[seed % len(_STYLES)]
        self._main: list[str] = []

    def _maybe(self, html: str, probability: float = 0.5) -> str:
        return html if self._random.random() < probability else ""

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = round(min_words * (max_words / min_words) ** self._random.random())
        syllables = iter(self._random.choices(_SYLLABLES, k=3 * n_words))
        return " ".join(map("".join, zip(syllables, syllables, syllables))).capitalize()

    def _prose(self, min_words: int, max_words: int) -> str:
        return self._words(min_words, max_words) + self._maybe(".", 0.85)

    def _kept(self, text: str) -> str:
        self._main.append(text)
        return text

    def _part(self, section: str, inner_html: str) -> str:
        tag, class_names = _PAGE_SECTIONS[section]
        style = self._style
        if style == "mixed":
            style = self._random.choice(("landmarks", "names", "anonymous"))
        if style == "table" and section in ("main", "article"):
            return inner_html
        if style == "landmarks" and tag not in ("div", "section"):
            return f"<{tag}>{inner_html}</{tag}>"
        class_name = (
            self._random.choice(class_names)
            if style in ("landmarks", "names")
            else "x1"
        )
        tag = tag if style == "landmarks" or tag == "form" else "div"
        return f'<{tag} class="{class_name}">{inner_html}</{tag}>'

    def _links(self, max_words: int = 2) -> str:
        n_links = self._random.randint(2, 6)
        links = [f'<a href="/">{self._words(1, max_words)}</a>' for _ in range(n_links)]
        list_items = "".join(f"<li>{link}</li>" for link in links)
        return self._maybe(f"<ul>{list_items}</ul>") or " | ".join(links)

    def _heading(self, text: str) -> str:
        return "<h{0}>{1}</h{0}>".format(self._random.randint(2, 4), text)

    def _blurb(self, text: str) -> str:
        return self._maybe(f"<p>{text}</p>") or text

    def _advert(self) -> str:
        link = self._maybe(f' <a href="/">{self._words(1, 4)}</a>')
        return self._part("advert", self._blurb(self._prose(3, 70) + link))

    def _form(self) -> str:
        fields = f"<label>{self._words(1, 4)}</label><input><button>{self._words(1, 2)}</button>"
        return self._part("form", self._maybe(f"<p>{self._prose(5, 25)}</p>") + fields)

    def _sidebar(self) -> str:
        description = self._maybe(f"<p>{self._prose(8, 60)}</p>")
        links = self._maybe(self._links(9), 0.8)
        return self._part(
            "sidebar",
            self._maybe(self._heading(self._words(1, 3))) + description + links,
        )

    def _comments(self) -> str:
        comments = self._maybe(self._heading(self._words(1, 3)))
        for _ in range(self._random.randint(1, 5)):
            author = self._maybe(
                f'<div><a href="/">{self._words(1, 2)}</a> 12:30</div>'
            )
            text = f"<p>{self._prose(4, 90)}</p>"
            text = self._maybe(self._part("comment text", text), 0.3) or text
            comments += self._part("comment", author + text)
        return self._part("comments", comments)

    def _paragraph(self, tag: str) -> str:
        first_word, space, rest = self._kept(self._prose(2, 150)).partition(" ")
        inline_tag = self._random.choice(("a", "b", "em", "span") if rest else ("b",))
        text = f"<{inline_tag}>{first_word}</{inline_tag}>{space}{rest}"
        return f"{text}<br><br>" if tag == "br" else f"<{tag}>{text}</{tag}>"

    def _body_block(self, tag: str) -> str:
        kind = self._random.choices(range(7), (24, 3, 2, 1, 1, 1, 5))[0]
        item_range = range(self._random.randint(2, 4))
        if kind == 0:
            return self._paragraph(tag)
        if kind == 1:
            return self._heading(self._kept(self._words(1, 8))) + self._paragraph(tag)
        if kind == 2:
            return f"<ul>{''.join(f'<li>{self._kept(self._prose(2, 25))}' for _ in item_range)}</ul>"
        if kind == 3:
            return f"<blockquote>{self._blurb(self._kept(self._prose(5, 60)))}</blockquote>"
        if kind == 4:
            return f"<pre>{self._kept(self._words(3, 30))}</pre>"
        if kind == 5:
            cells = "".join(f"<td>{self._kept(self._words(1, 6))}" for _ in item_range)
            return f"<table><tr>{cells}</table>"
        return self._inset(
            self._random.choice((self._advert, self._sidebar, self._form))
        )

    def _inset(self, render_boilerplate: Callable[[], str]) -> str:
        """Render in-article boilerplate with explicit markup, its only distinction from content."""
        original_style, self._style = self._style, self._random.choice(
            ("landmarks", "names")
        )
        html, self._style = render_boilerplate(), original_style
        return html

    def _article(self) -> str:
        html = ""
        if self._random.random() < 0.85:
            html = f"<h1>{self._kept(self._prose(2, 12))}</h1>"
            if self._style == "landmarks":
                html = self._maybe(f"<header>{html}</header>", 0.3) or html
        tag = self._random.choice(("p", "p", "p", "p", "div", "br"))
        for _ in range(self._random.choice((1, 1, 1, 2, 3))):
            body = self._paragraph(tag)
            body += "".join(
                self._body_block(tag) for _ in range(self._random.randint(0, 7))
            )
            wrapper = self._random.choice(("section", "div"))
            html += self._maybe(f"<{wrapper}>{body}</{wrapper}>", 0.3) or body
        html += self._maybe(self._part("share", self._links()), 0.3)
        return self._part(
            "article", html + self._maybe(self._inset(self._comments), 0.2)
        )

    def page(self) -> LabelledPage:
        notice = self._part(
            "notice", self._blurb(self._maybe("Cookies: ") + self._prose(6, 40))
        )
        site_name_template = self._random.choice(
            ("<h1>{}</h1>", '<a href="/">{}</a>', "<p>{}</p>")
        )
        top = self._maybe(notice, 0.3)
        top += self._maybe(
            self._part("header", site_name_template.format(self._words(1, 9)))
        )
        top += self._maybe(self._part("menu", self._links()), 0.9)
        top += self._maybe(self._advert(), 0.4)
        main_column = self._article() + self._maybe(self._comments(), 0.4)
        main_column += self._maybe(self._form(), 0.2)
        sidebar = self._maybe(self._sidebar()) or self._maybe(self._links())
        columns = [self._maybe(self._part("main", main_column)) or main_column, sidebar]
        self._random.shuffle(columns)
        middle = "".join(columns)
        legal_notice = self._blurb(self._maybe("&copy; ", 0.7) + self._prose(3, 30))
        if self._style == "table":
            middle = (
                f"<table><tr><td>{'<td>'.join(columns)}<tr><td>{legal_notice}</table>"
            )
        footer = self._maybe(
            self._part("footer", self._maybe(self._links()) + legal_notice), 0.9
        )
        body = top + middle + footer + self._maybe(notice, 0.1)
        body = self._maybe(f'<div id="wrapper">{body}</div>', 0.3) or body
        if self._random.random() < 0.05:
            self._main = []
            body = "".join(
                self._paragraph("p") for _ in range(self._random.randint(1, 4))
            )
        return LabelledPage(f"<html><body>{body}</body></html>", "\n".join(self._main))


def generate_layout_examples(seeds: range) -> Iterator[LabelledPage]:
    """Generate one deterministic labelled page per seed."""
    return (_LayoutGenerator(seed).page() for seed in seeds)
