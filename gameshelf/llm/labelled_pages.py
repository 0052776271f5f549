"""Generate a small synthetic training set of page layouts, for users without labelled pages.

Blocks are classified by counts and never by their wording, so the words here are placeholders.
Each page surrounds an article with typical boilerplate, in one of several common markup styles.
Most styles carry no semantic hints, which forces the tree to learn from words and links.
"""

import random
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

PAGES = 1_000
STYLES = ("tags", "names", "mixed", "opaque", "bare", "table", "flat")

# Minimum and maximum word counts of a first paragraph. Training must cover short ones too.
_OPENING_LENGTH_RANGES = [(1, 3), (1, 9), *[(10, 120)] * 4]

# The semantic element and class name that a site may use for each type of page section.
_SEMANTIC_MARKUP = {
    "header": ("header", "header"),
    "menu": ("nav", "menu"),
    "notice": ("dialog", "notice"),
    "advert": ("aside", "ad"),
    "article": ("article", "post"),
    "sidebar": ("aside", "sidebar"),
    "comments": ('section id="comments"', "comments"),
    "footer": ("footer", "footer"),
}


def generate_labelled_pages(
    spark: SparkSession, num_pages: int = PAGES, seed: int = 0
) -> DataFrame:
    """Generate synthetic pages, each with its ``html`` and expected main ``text``."""
    layouts = [
        _Layout(random.Random(f"{seed} {n}"), STYLES[n % len(STYLES)])
        for n in range(num_pages)
    ]
    html = [layout.page() for layout in layouts]
    texts = ["\n".join(layout.main_blocks) for layout in layouts]
    return spark.createDataFrame(pa.table({"html": html, "text": texts}))


class _Layout:
    def __init__(self, rng: random.Random, style: str):
        self.main_blocks: list[str] = []
        self._draw = rng
        self._style = style
        self._serial = count()

    def page(self) -> str:
        headline, article = self._article()
        above = self._some(
            self._notice, self._header, self._menu, self._menu, self._advert
        )
        above = "" if self._style != "flat" and self._chance(0.2) else above
        below = self._some(self._advert, self._sidebar, self._comments, self._form)
        sidebar = self._some(self._sidebar)
        footer = self._some(self._footer, self._notice)
        if self._style == "flat":
            # The article has no wrapper element, so only menu links signal that there is boilerplate.
            body = (
                above + self._menu() + article + self._some(self._sidebar, self._footer)
            )
        elif self._style == "table":
            cells = f"<td>{sidebar}</td><td>{article}</td></tr><tr><td>{below}</td>"
            body = f"<table><tr><td>{above}</td></tr><tr>{cells}</tr></table>{footer}"
        else:
            columns = self._draw.sample([sidebar, f"<div>{article}{below}</div>"], 2)
            body = (
                above
                + (article + below if self._chance(0.5) else "".join(columns))
                + footer
            )
        return f"<title>{headline} | site</title><body>{article if self._chance(0.1) else body}"

    def _article(self) -> tuple[str, str]:
        headline_html = self._main(1, 12) if self._chance(0.85) else ""
        headline = "".join(self.main_blocks)
        level = self._draw.choice("1112")
        headline_html = (
            _render_element('a href="/"', headline)
            if self._chance(0.15)
            else headline_html
        )
        heading = headline and _render_element(f"h{level}", headline_html)
        is_nested = self._style != "flat"
        if heading and is_nested and self._chance(0.25):
            heading = f"<header>{heading}<p>{self._words(1, 3)} {self._link(2, 2)}</p></header>"
        tag = 'div class="x"' if is_nested and self._chance(0.12) else "p"
        opening = _render_element(
            tag, self._main(*self._draw.choice(_OPENING_LENGTH_RANGES))
        )
        sections = [
            self._passages(tag) for _ in range(self._draw.choice([0, 1, 1, 2, 3]))
        ] or [""]
        sections[0] = opening + sections[0]
        if is_nested and self._chance(0.3):
            wrapper_tag = (
                "section" if self._style in ("tags", "names") else 'div class="y"'
            )
            sections = [_render_element(wrapper_tag, section) for section in sections]
        render_inset = self._draw.choice(
            [self._advert, self._advert, self._sidebar, self._form]
        )
        render_inset = (
            render_inset if self._style in ("tags", "names") else self._advert
        )
        body = (self._some(render_inset) if is_nested else "").join(sections)
        body += f"<div>{self._links(1, 2)}</div>" if self._chance(0.2) else ""
        if self._style in ("tags", "names") and self._chance(0.5):
            body += self._some(self._sidebar, self._form, self._comments, self._footer)
        if self._chance(0.15):
            return headline, heading + self._part("article", body)
        return headline, self._part("article", heading + body)

    def _passages(self, tag: str) -> str:
        def render_items(container_tag: str, item_tag: str, max_words: int) -> str:
            items = (self._main(1, max_words) for _ in range(self._draw.randint(2, 5)))
            return _render_element(
                container_tag,
                "".join(_render_element(item_tag, item) for item in items),
            )

        def wrap(content: str, wrapper_tag: str = 'div class="w"') -> str:
            return (
                content
                if self._style == "flat"
                else _render_element(wrapper_tag, content)
            )

        renderers = [
            lambda: _render_element(tag, self._main(15, 200)),
            lambda: _render_element(tag, self._main(1, 14)),
            lambda: _render_element("h2", self._main(1, 8))
            + _render_element(tag, self._main(8, 90)),
            lambda: _render_element("blockquote", self._main(4, 40)),
            lambda: render_items("ul", "li", 18),
            lambda: render_items("table", "td", 4),
            lambda: wrap(render_items("table", "td", 4)),
            lambda: wrap(_render_element("pre", self._main(1, 30))),
            lambda: wrap(_render_element("h2", self._main(1, 8)), "header")
            + renderers[0](),
        ]
        weights = [10, 4, 2, 1, 1, 0.5, 0.3, 0.3, 2 * (self._style == "tags")]
        selected = self._draw.choices(renderers, weights, k=self._draw.randint(0, 6))
        return "".join(render() for render in selected)

    def _header(self) -> str:
        site_name = self._link(1, 2) if self._chance(0.6) else self._words(1, 3)
        tagline = _render_element("p", self._words(2, 9)) if self._chance(0.5) else ""
        return self._part(
            "header",
            _render_element(self._draw.choice(["h1", "div", "div"]), site_name)
            + tagline,
        )

    def _menu(self) -> str:
        return self._part("menu", self._links(1, 2))

    def _notice(self) -> str:
        consent = self._draw.choice(
            ["", self._link(1, 2), f"<button>{self._words(1, 1)}</button>"]
        )
        return self._part("notice", self._loose(f"{self._words(6, 70)} {consent}"))

    def _advert(self) -> str:
        content = self._link(3, 12) if self._chance(0.3) else self._words(2, 20)
        return self._part("advert", self._loose(content))

    def _sidebar(self) -> str:
        about = _render_element("p", self._words(8, 160)) if self._chance(0.5) else ""
        about = "" if self._style == "flat" else about
        if about and self._chance(0.4):
            about = _render_element(
                "div", _render_element("h3", self._link(3, 9)) + about
            )
        links = "" if about and self._chance(0.5) else self._links(2, 9)
        return self._part(
            "sidebar", _render_element("h3", self._words(1, 6)) + about + links
        )

    def _comments(self) -> str:
        def render_comment() -> str:
            author = self._link(1, 2) if link_authors else self._words(1, 4)
            return _render_element(
                wrapper_tag,
                _render_element("div", author)
                + _render_element("p", self._words(3, 90)),
            )

        link_authors = self._chance(0.5)
        wrapper_tag = self._draw.choice(["div", 'div class="z"', "article"])
        thread = "".join(
            render_comment() for _ in range(self._draw.choice([1, 2, 3, 4, 10]))
        )
        return self._part("comments", _render_element("h3", self._words(1, 7)) + thread)

    def _form(self) -> str:
        return _render_element(
            "form",
            _render_element("p", self._words(3, 20))
            + _render_element("button", "Send"),
        )

    def _footer(self) -> str:
        links = self._links(1, 2) if self._chance(0.5) or self._style == "flat" else ""
        return self._part("footer", links + self._loose(self._words(3, 30)))

    def _part(self, section_type: str, content: str) -> str:
        tag, class_name = _SEMANTIC_MARKUP[section_type]
        tags_by_style = {
            "tags": tag,
            "names": f'div class="{class_name}"',
            "bare": "div",
            "table": "div",
        }
        tags_by_style["opaque"] = f'div class="c{next(self._serial)}"'
        if self._style == "flat":
            return f"<p>{content}<p>"
        return _render_element(
            tags_by_style.get(self._style)
            or self._draw.choice(list(tags_by_style.values())),
            content,
        )

    def _main(self, min_words: int, max_words: int) -> str:
        """Generate and record a block of article text, sometimes ending it with a link."""
        self.main_blocks.append(text := self._words(min_words, max_words))
        words = text.split()
        num_link_words = self._draw.randint(1, 8) if self._chance(0.2) else 0
        if not 0 < num_link_words < len(words):
            return text
        return f'{" ".join(words[:-num_link_words])} <a href="/">{" ".join(words[-num_link_words:])}</a>'

    def _links(self, min_words: int, max_words: int) -> str:
        links = [
            self._link(min_words, max_words) for _ in range(self._draw.randint(2, 6))
        ]
        if self._chance(0.7):
            return _render_element(
                "ul", "".join(_render_element("li", link) for link in links)
            )
        return _render_element("p", " | ".join(links))

    def _link(self, min_words: int, max_words: int) -> str:
        return _render_element('a href="/"', self._words(min_words, max_words))

    def _loose(self, text: str) -> str:
        return _render_element("p", text) if self._chance(0.4) else text

    def _words(self, min_words: int, max_words: int) -> str:
        return f"w{next(self._serial)}" + " word" * (
            self._draw.randint(min_words, max_words) - 1
        )

    def _some(self, *renderers) -> str:
        return "".join(render() for render in renderers if self._chance(0.55))

    def _chance(self, probability: float) -> bool:
        return self._draw.random() < probability


def _render_element(tag: str, content: str) -> str:
    return f"<{tag}>{content}</{tag.split()[0]}>"
