"""Split a web page into blocks of visible text, annotated with signals from the surrounding markup.

Parsing runs in linear time and tolerates malformed HTML, including unclosed, unmatched and truncated tags.
"""

import html
import re
from collections import Counter
from dataclasses import dataclass
from typing import Self

# Tags grouped by how their content is handled.
RAW_TAGS = frozenset("script style title textarea noscript noframes iframe".split())
INVISIBLE_TAGS = frozenset(
    "template svg canvas object audio video select datalist button".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
# Tags and class, id or role keywords that identify boilerplate and article content.
BOILERPLATE_TAGS = frozenset("nav header footer aside form menu dialog".split())
BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu menubar breadcrumb breadcrumbs pagination pager toolbar topbar search skip
    header masthead banner footer foot contentinfo copyright legal sidebar side aside complementary widget
    related recommended popular trending tags notice alert alertdialog dialog modal popup overlay cookie cookies
    consent gdpr disclaimer ad ads adsbygoogle advert adverts advertisement advertising sponsor sponsored promo
    form newsletter subscribe signup login share sharing social comment comments commentlist reply replies
    respond discussion disqus""".split()
)
ARTICLE_WORDS = frozenset("article main content post entry story".split())
# Ignore boilerplate keywords on an element with an h1 and most of the page's prose (at least this many characters).
WRAPPER_CHARS = 300

# Enclosing block elements that each start tag implicitly closes. Other block tags close only a paragraph.
_IMPLIED_ENDS = {
    "br": set(),
    "li": {"p", "li"},
    "dt": {"p", "dt", "dd"},
    "dd": {"p", "dt", "dd"},
    "td": {"p", "td", "th"},
    "th": {"p", "td", "th"},
    "tr": {"p", "td", "th", "tr"},
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)(?:>|\Z)"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*+(?:>|\Z)",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_RAW_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TAGS
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# A class such as "has-sidebar" describes an element's layout or topic rather than its role.
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element with its own and inherited flags. ``holder`` is its nearest block-level ancestor.

    Once the element is closed, ``prose`` is its non-link character count and ``headline`` is true if it contains an h1.
    """

    tag: str
    holder: "Element | None" = None
    unseen: bool = False
    link: bool = False
    article: bool = False
    furniture: str = ""
    headline: bool = False
    prose: int = 0

    @property
    def block(self) -> "Element":
        """This element if it is block-level, otherwise its nearest block-level ancestor."""
        return self if self.tag in BLOCK_TAGS else self.holder


@dataclass(slots=True)
class Block:
    """Text between two block boundaries, with the fractions of it inside links, boilerplate and an article."""

    element: Element
    text: str
    link_share: float
    furniture_share: float
    article_share: float


def extract_text_blocks(page: str) -> list[Block]:
    """Return the page's text blocks in order, with character references decoded and whitespace collapsed.

    If an element named like "sidebar-layout" or "comments-open" turns out to wrap the article, the page is parsed
    again with that element's boilerplate keywords ignored.
    """
    parser = _BlockParser(set()).read(page)
    wrapper_indices = parser.wrappers()
    return (
        _BlockParser(wrapper_indices).read(page) if wrapper_indices else parser
    ).blocks


class _BlockParser:
    def __init__(self, wrapper_indices: set[int]):
        self.blocks: list[Block] = []
        self._wrappers = wrapper_indices
        self._stack = [Element("html")]
        self._open_tags: Counter[str] = Counter()
        self._runs: list[tuple[str, Element]] = []
        self._named_as_furniture: list[Element] = []

    def read(self, page: str) -> Self:
        position = 0
        while markup := _MARKUP.search(page, position):
            if markup.start() > position:
                self.add_text(page[position : markup.start()])
            closing, tag, attributes = markup.groups()
            position = markup.end()
            if tag is None:
                continue
            tag = tag.lower()
            if closing:
                self.close(tag)
            elif tag not in RAW_TAGS:
                self.open(tag, attributes)
            elif not attributes.endswith("/"):
                position = _RAW_ENDS[tag].search(page, position).start()
        self.add_text(page[position:])
        while len(self._stack) > 1:
            self.close(self._stack[-1].tag)
        self.end_block()
        return self

    def wrappers(self) -> set[int]:
        """Return the indices of article wrappers among the elements with boilerplate keywords, in document order."""
        min_chars = max(WRAPPER_CHARS, self._stack[0].prose // 2 + 1)
        return {
            i
            for i, element in enumerate(self._named_as_furniture)
            if element.headline and element.prose >= min_chars
        }

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.unseen:
            self._runs.append((text, element))
            element.prose += 0 if element.link else len(text.strip())

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            while (current_tag := self._stack[-1].block.tag) in _IMPLIED_ENDS.get(
                tag, {"p"}
            ):
                self.close(current_tag)
            if not self._stack[-1].unseen:
                self.end_block()
        elif tag == "a":
            self.close(tag)
        if tag not in VOID_TAGS and not (
            attributes == "/" or attributes.endswith((" /", '"/', "'/"))
        ):
            self._stack.append(self._element(tag, attributes))
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        while self._open_tags[tag]:
            element = self._stack.pop()
            self._open_tags[element.tag] -= 1
            self._stack[-1].prose += element.prose
            self._stack[-1].headline |= element.headline
            if element.tag in BLOCK_TAGS and not element.unseen:
                self.end_block()
            if element.tag == tag:
                break

    def end_block(self) -> None:
        runs, self._runs = self._runs, []
        if text := " ".join("".join([_unescape(run) for run, _ in runs]).split()):
            total = link_chars = boilerplate_chars = article_chars = 0
            for run, element in runs:
                length = len(run.strip())
                total += length
                link_chars += length * element.link
                boilerplate_chars += length * bool(element.furniture)
                article_chars += length * element.article
            self.blocks.append(
                Block(
                    runs[0][1].block,
                    text,
                    link_chars / total,
                    boilerplate_chars / total,
                    article_chars / total,
                )
            )

    def _element(self, tag: str, attributes: str) -> Element:
        parent = self._stack[-1]
        words, is_hidden = (
            _parse_attributes(attributes)
            if attributes and tag not in ("html", "body")
            else ((), False)
        )
        boilerplate_type = parent.furniture
        boilerplate_word = next(
            (word for word in words if word in BOILERPLATE_WORDS), ""
        )
        # Some pages are wrapped entirely in a form, or in a layout element named after its sidebar.
        if tag == "main" or (tag == "article" and boilerplate_type == "form"):
            boilerplate_type = ""
        if tag in BOILERPLATE_TAGS:
            boilerplate_type = boilerplate_type or tag
        elif tag == "article" and self._open_tags[tag]:
            boilerplate_type = "comment"
        elif tag != "main" and len(self._named_as_furniture) not in self._wrappers:
            boilerplate_type = boilerplate_type or boilerplate_word
        # In an article's own header, the headline is content but bylines are still boilerplate.
        if tag in HEADING_TAGS and boilerplate_type == "header" and parent.article:
            boilerplate_type = ""
        in_article = parent.article or (
            not boilerplate_type
            and (tag in ARTICLE_WORDS or not ARTICLE_WORDS.isdisjoint(words))
        )
        is_invisible = parent.unseen or is_hidden or tag in INVISIBLE_TAGS
        in_link = parent.link or (tag == "a" and "href" in attributes.lower())
        element = Element(
            tag,
            parent.block,
            is_invisible,
            in_link,
            in_article,
            boilerplate_type,
            headline=tag == "h1",
        )
        if boilerplate_word:
            self._named_as_furniture.append(element)
        return element


def _parse_attributes(attributes: str) -> tuple[list[str], bool]:
    """Return the words in an element's class, id and role, and whether the element is hidden."""
    words, is_hidden = [], False
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name in ("class", "id", "role"):
            words += [
                word.lower() for word in _NAME_WORD.findall(_LAYOUT_NAME.sub("", value))
            ]
        elif name == "hidden" or (name == "style" and _HIDDEN_STYLE.search(value)):
            is_hidden = True
    return words, is_hidden


def _unescape(text: str) -> str:
    # A numeric reference with thousands of digits is invalid and exceeds Python's integer conversion limit.
    return html.unescape(re.sub(r"&#\d{99,}+;?", "�", text)) if "&" in text else text
