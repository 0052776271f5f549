"""Split a web page into a flat list of text blocks and extract features for each block.

The features are word count and link density, from Kohlschütter, Fankhauser and Nejdl,
"Boilerplate Detection using Shallow Text Features" (2010). They are computed for the block, the
previous and next blocks, and its group (the sibling blocks in one container). Hints from tags and
class names are also included. This module does not decide which blocks are kept.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

FEATURES = (
    *("words", "link_density"),
    *("words_before", "link_density_before"),
    *("words_after", "link_density_after"),
    # group_words covers only the block's own container, excluding links and negatively hinted text.
    *("group_words", "group_link_density"),
    # 2 in the main (highest-scoring) group, 1 elsewhere in that group's container, else 0.
    "nearness",
    # 1 if that container is an article or excludes some of the page's blocks, else 0.
    "set_apart",
    # -1 before the headline, 0 for the headline, 1 up to the end of the main group, 2 after it.
    "side",
    # 0 for bare text, 1 for a paragraph or similar, 2 for a heading, 3 for code, a quotation,
    # a caption or a data table cell.
    "kind",
    # -2 in boilerplate such as a menu or advert, -1 in a header or outside the page's main element,
    # 2 in the main group's article, 1 in another article.
    "hint",
)

# Tags grouped by their effect on text flow.
_INVISIBLE_TAGS = """audio canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
_VOID_TAGS = set(
    "area base col embed hr img input link meta param source track wbr".split()
)
_PAGE_LEVEL_TAGS = set("html head body".split())
_CONTROL_TAGS = set("button label".split())
_HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
_SPECIAL_CONTENT_TAGS = set("pre blockquote td th caption figcaption".split())
_PARAGRAPH_TAGS = _HEADING_TAGS | _SPECIAL_CONTENT_TAGS | set("p li dt dd".split())
_KIND_BY_TAG = (
    dict.fromkeys(_PARAGRAPH_TAGS, 1)
    | dict.fromkeys(_HEADING_TAGS, 2)
    | dict.fromkeys(_SPECIAL_CONTENT_TAGS, 3)
)
_GROUPING_TAGS = set("ul ol dl table thead tbody tfoot tr figure hgroup".split())
_TABLE_PART_TAGS = set("thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = set(
    "div section article main header center details summary address fieldset".split()
)
_BOILERPLATE_TAGS = set("nav aside footer menu dialog form search".split())
_BLOCK_TAGS = _PARAGRAPH_TAGS | _GROUPING_TAGS | _CONTAINER_TAGS | _BOILERPLATE_TAGS
_TRANSPARENT_TAGS = (_PARAGRAPH_TAGS | _GROUPING_TAGS | {"a"}) - {"td"}
# Open elements that a start tag implicitly closes. Any block also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in an element's class, id or role that hint at its purpose.
_ADVERT_NAMES = set(
    "ad ads adsbygoogle adv advert advertisement advertising adverts promo sponsored".split()
)
_COMMENT_NAMES = set("comment comments discussion disqus replies reply respond".split())
_BOILERPLATE_NAMES = set(
    """alert alertdialog banner bio breadcrumb breadcrumbs complementary consent contentinfo cookie
    cookies copyright dialog disclaimer foot footer gdpr legal login masthead menu modal nav
    navigation newsletter notice pager pagination paywall popup recommended related search share
    sharing side signup sidebar social sponsor subscribe tags toolbar topbar trending
    widget""".split()
).union(_ADVERT_NAMES, _COMMENT_NAMES)
_HEADER_NAMES = set("byline head header meta".split())
_ARTICLE_NAMES = set("article entry post story".split())

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    r"<(?:!--.*?(?:-->|\Z)"
    rf"|({'|'.join(_INVISIBLE_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?<!/)>(.*?)(?:</\1\s*>|\Z)"
    rf"|(/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)"
    r"|[!?/][^>]*+(?:>|\Z))",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_NAMING_ATTRIBUTE = re.compile(
    r"""(?i)\s(class|id|role|itemprop|aria-label)\s*=\s*("[^"]*"|'[^']*'|\S+)"""
)
# Classes such as "category-social" and "has-comments" describe topic or contents, not purpose.
_IGNORED_NAME_PATTERN = re.compile(
    r"(?<![\w-])(?:category|tag|topic)-[\w-]+|\b(?:has|no|with|without)-[\w-]+"
    r"|\b(?:ads?|comments?)-(?:allowed|enabled|free|open)\b"
)
# Matches the suffix in names such as "commentlist" and "adbox".
_LAYOUT_SUFFIX = re.compile(
    r"(?:area|bar|block|box|form|links|list|slot|unit|wrap|wrapper)$"
)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|aria-hidden=["']?true"""
    r"|display\s*:\s*none|(?<!-)visibility\s*:\s*hidden",
    re.IGNORECASE,
)
# Common CSS classes that hide an element, unless a responsive class shows it on wide screens.
_HIDING_CLASSES = set(
    "d-none headerlink hidden screen-reader-text sr-only visually-hidden".split()
)
_RESPONSIVE_DISPLAY_CLASS = re.compile(
    r"\b(?:sm|md|lg|xl)[:-](?:block|flex|grid|inline|table)"
)
_WORD = re.compile(r"\w")
# Python rejects integers with thousands of digits, and eight already exceed the Unicode range.
_OVERLONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# For scripts written without spaces, this many characters count as one word.
_MAX_WORD_LENGTH = 12
# Main group score multipliers for text right after the headline and for text in an article.
_OPENING_WEIGHT, _ARTICLE_WEIGHT = 10, 3
_OPENING_WORDS, _SIGNATURE_WORDS = 10, 5
# Below this word count, spanning the whole page does not make a form or notice a page wrapper.
_PAGE_WRAPPER_WORDS = 40
# A paragraph this long in an article's header is a summary rather than a byline.
_SUMMARY_WORDS = 25


@dataclass(slots=True, eq=False)
class _Element:
    tag: str
    parent: "_Element | None" = None
    box: "_Element | None" = None
    article: "_Element | None" = None
    style: str = ""
    hint: int = 0
    words: int = 0
    blocks: int = 0
    is_remark: bool = False
    is_intrusion: bool = False
    is_widget: bool = False
    is_closed: bool = False
    in_main: bool = False
    in_layout_table: bool = False
    holds_main: bool = False
    holds_blocks: bool = False
    holds_title: bool = False
    holds_name: bool = False


@dataclass(slots=True)
class _Block:
    text: str
    words: int
    link_density: float
    element: _Element

    @property
    def plain_words(self) -> float:
        return self.words * (1 - self.link_density) * (self.element.hint == 0)


def extract_block_features(html: str) -> list[tuple]:
    """Return a ``(text, *FEATURES)`` tuple for each visible text block, in page order."""
    page = _ParsedPage(html)
    blocks = page.blocks
    if not blocks:
        return []
    groups = [_get_group_key(block.element) for block in blocks]
    headline_idx = _find_headline(blocks, page.title)
    main_key = _find_main_group(blocks, groups, headline_idx)
    # When containers act as paragraphs, the lists and headings between them join the main group.
    groups = [
        main_key if group == (main_key[0], False, main_key[2]) else group
        for group in groups
    ]
    total_words = Counter()
    link_words = Counter()
    plain_words = Counter()
    for block, group in zip(blocks, groups):
        total_words[group] += block.words
        link_words[group] += block.words * block.link_density
        plain_words[group, _get_container(block.element)] += block.plain_words

    main_indices = [i for i, group in enumerate(groups) if group == main_key]
    first = blocks[main_indices[0]].element
    main_subtree = page.inside(_get_container(first))
    set_apart = bool(first.article) or any(
        block.element not in main_subtree for block in blocks
    )
    start = (
        main_indices[0] if headline_idx is None else min(headline_idx, main_indices[0])
    )

    text_features = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    rows = []
    for i, (block, group) in enumerate(zip(blocks, groups)):
        element = block.element
        rows.append(
            (
                block.text,
                *text_features[i + 1],
                *text_features[i],
                *text_features[i + 2],
                plain_words[group, _get_container(element)],
                link_words[group] / total_words[group],
                (
                    2
                    if group == main_key and not element.hint
                    else int(element in main_subtree)
                ),
                int(set_apart),
                (
                    0
                    if i == headline_idx
                    else -1 if i < start else 1 + (i > main_indices[-1])
                ),
                0 if element.in_layout_table else _KIND_BY_TAG.get(element.tag, 0),
                element.hint
                or bool(element.article) * (1 + (element.article is first.article)),
            )
        )
    return rows


def _get_container(element: _Element) -> _Element:
    """Return the container that holds this element's own text and its sibling blocks."""
    if element.holds_blocks and element.tag not in _TRANSPARENT_TAGS:
        return element
    return element.box or element


def _get_group_key(element: _Element) -> tuple:
    """Return a grouping key shared by sibling containers with the same class.

    This keeps an article together when an advert splits it. Next to a headline, sections and
    identically wrapped blocks are grouped too.
    """
    ancestor = container = _get_container(element)
    is_bare_text = element is not container and element.tag not in _PARAGRAPH_TAGS
    container_key = (
        (container.parent, container.style) if container.style else container
    )
    wrappers = []
    while ancestor.parent and (
        ancestor.blocks == 1 or (ancestor is container and container.tag == "section")
    ):
        wrappers.append((ancestor.tag, ancestor.style))
        ancestor = ancestor.parent
    if (
        wrappers
        and ancestor.holds_title
        and ancestor.parent
        and not container.holds_title
    ):
        container_key = (
            (ancestor, container.style) if container.style else (ancestor, *wrappers)
        )
    return container_key, is_bare_text and (element.tag, element.style), element.hint


def _find_headline(blocks: list[_Block], title: str) -> int | None:
    """Return the index of the most likely headline, or ``None`` if there is no candidate."""
    candidates = [
        (
            (
                element.hint > -2,
                bool(element.article),
                in_title,
                block.words * in_title,
                element.hint,
            ),
            -i,
        )
        for i, block in enumerate(blocks)
        if (element := block.element).tag in _HEADING_TAGS
        and ((in_title := _matches_title(block, title)) or element.tag == "h1")
        and not _is_logo(block, title)
    ]
    return -max(candidates)[1] if candidates else None


def _matches_title(block: _Block, title: str) -> bool:
    return (
        block.element.tag in _HEADING_TAGS
        and block.words > 1
        and block.text[:40] in title
    )


def _is_logo(heading: _Block, title: str) -> bool:
    """Check if a heading is a link or in a header, outside the content, and not in the title."""
    element = heading.element
    if element.article or element.in_main or heading.text[:40] in title:
        return False
    return heading.link_density == 1 or element.hint < 0


def _find_main_group(
    blocks: list[_Block], groups: list[tuple], headline_idx: int | None
) -> tuple:
    """Return the key of the group most likely to be the main content.

    Groups are scored per container, so many comments can't add up to outscore an article. Sibling
    articles are treated as comments or teasers, and are boosted only if they contain the headline.
    """
    articles = {block.element.article for block in blocks} - {None}
    articles_per_parent = Counter(article.parent for article in articles)
    boosted = {
        a for a in articles if a.holds_title or articles_per_parent[a.parent] == 1
    }
    scores = Counter()
    links = Counter()
    opening_key = None
    comments = _find_comment_containers(blocks)
    for i, (block, group) in enumerate(zip(blocks, groups)):
        element, key = block.element, (group, _get_container(block.element))
        links[key] += block.link_density == 1 and i != headline_idx
        if element.hint < 0 or element.tag in _HEADING_TAGS or key[1] in comments:
            scores[key] += 1e-3 * (2 + element.hint)
            continue
        scores[key] += block.plain_words * (
            _ARTICLE_WEIGHT if element.article in boosted else 1
        )
        if opening_key is None and headline_idx is not None and i > headline_idx:
            is_prose = (
                block.plain_words >= _OPENING_WORDS
                and element.tag not in _SPECIAL_CONTENT_TAGS - {"td"}
            )
            if is_prose or group == groups[headline_idx]:
                opening_key = key
    if opening_key:
        scores[opening_key] *= _OPENING_WEIGHT
    return max(scores, key=lambda key: scores[key] / (1 + min(links[key], 2)))[0]


def _find_comment_containers(blocks: list[_Block]) -> set[_Element]:
    """Find likely comments: similar sibling containers with a short byline above paragraphs."""
    prose_containers = {
        _get_container(block.element) for block in blocks if block.element.tag == "p"
    }
    first_blocks = {_get_container(block.element): block for block in reversed(blocks)}
    candidates = [
        container
        for container, first_block in first_blocks.items()
        if container in prose_containers and not container.holds_title
        if first_block.words <= _SIGNATURE_WORDS
        and first_block.element.tag not in _PARAGRAPH_TAGS
    ]
    sibling_counts = Counter((c.parent, c.tag, c.style) for c in candidates)
    return {c for c in candidates if sibling_counts[c.parent, c.tag, c.style] > 1}


def _decode_entities(markup: str) -> str:
    return (
        unescape(_OVERLONG_REFERENCE.sub(r"&#\1", markup)) if "&" in markup else markup
    )


class _ParsedPage:
    """A page parsed into ``blocks`` and a ``title``. Unclosed and unmatched tags are tolerated."""

    def __init__(self, html: str):
        self.title, self.blocks = "", []
        self._elements = [_Element("")]
        self._open = self._elements[:]
        self._open_tags = Counter()
        self._parts = []
        self._linked = 0
        self._after_break = False
        self._has_words = self._has_plain_words = False
        # Tag and nesting depth of the inline element whose text is being skipped.
        self._intruder, self._intruders = "", 0
        offset = 0
        for match in _MARKUP.finditer(html):
            if match.start() > offset:
                self._add_text(html[offset : match.start()])
            offset = match.end()
            invisible_tag, content, closing, tag, attributes = match.groups()
            if tag:
                self._meet(tag.lower(), bool(closing), attributes)
            elif invisible_tag and invisible_tag.lower() == "title":
                self.title = self.title or " ".join(_decode_entities(content).split())
        self._add_text(html[offset:])
        self._end_block()
        self._hand_hints_down()
        self._mark_layout_tables()

    def inside(self, root: _Element) -> set[_Element]:
        subtree = {root}
        for element in self._elements:
            if element.parent in subtree:
                subtree.add(element)
        return subtree

    def _meet(self, tag: str, closing: bool, attributes: str) -> None:
        if tag in _BLOCK_TAGS or tag == "hr" or (tag == "br" and self._after_break):
            self._end_block()
        if self._intruders:
            self._intruders += (tag == self._intruder) * (-1 if closing else 1)
        elif tag == "br":
            self._parts.append(" ")
            self._after_break = True
        elif tag == "a":
            self._end_link()
            in_heading = self._open[-1].tag in _HEADING_TAGS
            if (
                not closing
                and in_heading
                and _parse_element(tag, attributes).is_intrusion
            ):
                self._intruder, self._intruders = tag, 1
            elif not closing and "href" in attributes.lower():
                self._push(_Element("a"))
        elif closing:
            if self._open_tags[tag]:
                self._end_block()
                while (element := self._pop()).tag != tag:
                    pass
                element.is_closed = True
        elif tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (top := self._open[-1].tag) == "p"
                or top in _HEADING_TAGS
                or top in tags_to_close
            ):
                self._pop()
            self._push(_parse_element(tag, attributes))
        elif (
            tag not in _VOID_TAGS
            and tag not in _PAGE_LEVEL_TAGS
            and not attributes.endswith("/")
        ):
            if attributes or "-" in tag or tag in _CONTROL_TAGS or self._open_tags[tag]:
                self._meet_inline(_parse_element(tag, attributes))

    def _meet_inline(self, element: _Element) -> None:
        """Handle an inline start tag.

        Within a sentence, hidden elements, controls and adverts are skipped. Between blocks, any
        boilerplate element is treated as a container.
        """
        in_sentence = self._has_words or self._open[-1].tag in _PARAGRAPH_TAGS
        if in_sentence and element.is_intrusion:
            self._intruder, self._intruders = element.tag, 1
        elif self._open_tags[element.tag] or (element.hint == -2 and not in_sentence):
            self._end_block()
            self._push(element)

    def _push(self, element: _Element) -> None:
        parent = element.parent = self._open[-1]
        element.box = parent.box if parent.tag in _TRANSPARENT_TAGS else parent
        # Only an <article> tag can start a nested article.
        if element.tag != "article":
            element.article = parent.article or element.article
        element.holds_main = element.in_main or (
            element.tag == "h1" and bool(element.article)
        )
        element.in_main |= parent.in_main
        parent.holds_blocks |= element.tag != "a"
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[element.tag] += 1

    def _pop(self) -> _Element:
        element = self._open.pop()
        self._open_tags[element.tag] = max(self._open_tags[element.tag] - 1, 0)
        return element

    def _end_link(self) -> None:
        if self._open[-1].tag == "a":
            self._open.pop()
        self._open_tags["a"] = 0

    def _add_text(self, markup: str) -> None:
        if self._intruders:
            return
        text = _decode_entities(markup)
        self._parts.append(text)
        self._after_break = self._after_break and text.isspace()
        self._has_words |= (has_words := bool(_WORD.search(text)))
        if self._open_tags["a"]:
            self._linked += sum(map(len, text.split()))
        else:
            self._has_plain_words |= has_words

    def _end_block(self) -> None:
        self._intruders = 0
        if not self._parts:
            return
        if words := "".join(self._parts).split():
            text, element = " ".join(words), self._open[-1]
            word_count = max(len(words), len(text) // _MAX_WORD_LENGTH)
            # Separators between menu links don't lower the link density.
            only_links = self._linked and not self._has_plain_words
            link_density = (
                1.0 if only_links else self._linked / (len(text) - len(words) + 1)
            )
            element = element.parent if element.tag == "a" else element
            self.blocks.append(_Block(text, word_count, link_density, element))
        self._parts, self._linked = [], 0
        self._has_words = self._has_plain_words = False

    def _mark_layout_tables(self) -> None:
        """Mark a table as layout rather than data if any of its cells contains blocks."""
        parts = [
            element for element in self._elements if element.tag in _TABLE_PART_TAGS
        ]
        for part in reversed(parts):
            is_layout_cell = part.tag == "td" and part.holds_blocks
            part.parent.in_layout_table |= part.in_layout_table or is_layout_cell
        for part in parts:
            part.in_layout_table = part.parent.in_layout_table

    def _hand_hints_down(self) -> None:
        """Propagate boilerplate hints from elements to their descendants.

        A form, or a class such as "sidebar-left", is ignored if it wraps the main content. So is
        "widget" on a widget-based page, where a widget contains the heading that matches the title.
        """
        root, *elements = self._elements
        for block in self.blocks:
            block.element.words += block.words
            block.element.blocks += 1
            if _matches_title(block, self.title) and not block.link_density:
                block.element.holds_name = True
                block.element.holds_title |= bool(block.element.article)
        for element in reversed(elements):
            element.parent.words += element.words
            element.parent.blocks += element.blocks
            element.parent.holds_title |= element.holds_title
            element.parent.holds_name |= element.holds_name
            element.parent.holds_main |= element.holds_main
        is_widget_page = any(
            element.is_widget and element.holds_name for element in elements
        )
        for element in elements:
            is_wrapper = (
                element.hint
                and element.holds_blocks
                and _is_page_wrapper(element, root.words)
            )
            if is_wrapper or (is_widget_page and element.is_widget):
                element.hint = 0
            element.hint = min(element.hint, element.parent.hint)
        has_main = any(
            block.element.in_main and block.plain_words for block in self.blocks
        )
        for element in self._elements:
            is_summary = element.tag == "p" and element.words >= _SUMMARY_WORDS
            if (
                element.hint == -1
                and element.article
                and (element.tag in _HEADING_TAGS or is_summary)
            ):
                element.hint = 0
            if has_main and not element.in_main and not element.article:
                element.hint = min(element.hint, -1)


def _is_page_wrapper(element: _Element, page_words: int) -> bool:
    if element.tag in ("nav", "header", "aside") and not element.is_closed:
        # The end tag is missing, so the content that follows was parsed as its children.
        return element.holds_main
    if element.tag in _BLOCK_TAGS and element.tag not in (
        "div",
        "section",
        "article",
        "main",
        "form",
    ):
        return False
    if element.holds_title and element.words >= 0.4 * page_words:
        return True
    spans_page = element.words == page_words >= _PAGE_WRAPPER_WORDS
    return not element.is_remark and (element.holds_main or spans_page)


def _is_hidden_by_class(classes: str) -> bool:
    has_hiding_class = not _HIDING_CLASSES.isdisjoint(classes.strip("\"'").split())
    return has_hiding_class and not _RESPONSIVE_DISPLAY_CLASS.search(classes)


def _parse_element(tag: str, attributes: str) -> _Element:
    element, names = _Element(tag, in_main=tag == "main"), set(tag.split("-"))
    for attribute, value in _NAMING_ATTRIBUTE.findall(attributes):
        attribute = attribute.lower()
        parts = _NAME_PART.findall(_IGNORED_NAME_PATTERN.sub("", value))
        if attribute == "class":
            element.style = value
        element.in_main |= attribute == "role" and parts == ["main"]
        # Heading ids and multi-word ARIA labels describe the content, not the element's purpose.
        if (attribute == "id" and tag in _HEADING_TAGS) or (
            attribute == "aria-label" and parts[1:]
        ):
            continue
        names.update(map(str.lower, parts))
    names |= {_LAYOUT_SUFFIX.sub("", name) for name in names} & _BOILERPLATE_NAMES
    element.holds_title = tag == "h1" or element.in_main
    element.is_remark = bool(names & _COMMENT_NAMES)
    is_hidden = bool(_HIDDEN.search(attributes)) or _is_hidden_by_class(element.style)
    element.is_intrusion = (
        is_hidden or tag in _CONTROL_TAGS or bool(names & _ADVERT_NAMES)
    )
    if element.is_intrusion or tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES:
        element.hint = -2
        is_generic = (
            not element.is_intrusion
            and tag not in _BOILERPLATE_TAGS
            and not names & _HEADER_NAMES
        )
        element.is_widget = is_generic and names & _BOILERPLATE_NAMES == {"widget"}
    elif names & _HEADER_NAMES:
        element.hint = -1
    elif names & _ARTICLE_NAMES and tag not in _TRANSPARENT_TAGS:
        element.article = element
    return element
