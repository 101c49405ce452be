"""Parse HTML into blocks of visible text, each linked to its DOM element."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by their effect on text extraction.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre section summary table td th tr ul".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr"},
} | dict.fromkeys(("td", "th"), {"td", "th", "tr"})

# Keywords in tag names, roles, classes and ids that indicate article content or boilerplate.
_ARTICLE_KEYWORDS = frozenset("article articlebody entry main post story".split())
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs byline comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion disqus foot footer form gdpr legal "
    "masthead menu modal nav navbar navigation newsletter notice pager pagination popup promo recommended related "
    "replies reply responses share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar "
    "topbar widget".split()
)

_split_attribute_words = re.compile(r"[A-Z]?[a-z0-9]*[a-z]|[A-Z]+(?![a-z])").findall
_is_modifier_class = re.compile(r"(?:has|with|no|tag|category)[-_]").match
_is_hidden_style = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
).search
_NUMERIC_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """A block-level element. `is_article` and `is_furniture` (boilerplate) are derived from its own markup."""

    tag: str
    parent: "Element | None"
    depth: int = 0
    is_article: bool = False
    is_furniture: bool = False


@dataclass(slots=True)
class Block:
    text: str
    link_chars: int
    element: Element


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse any string into block-level elements and text blocks, in document order. Tolerates unclosed tags."""
    parser = _BlockParser()
    parser.feed(_sanitize_html(html))
    parser.close()
    parser.end_block()
    return parser.elements, parser.blocks


def _sanitize_html(html: str) -> str:
    """Rewrite constructs that make `HTMLParser` raise or take quadratic time.

    As in browsers, `<![` opens a comment, an unclosed comment extends to the end of the input, and an oversized
    numeric character reference is out of range. Everything after the last `>` is treated as text.
    """
    unclosed_comment_start = html.find(
        "<!--", max(html.rfind("-->"), html.rfind("</script"), 0)
    )
    markup, separator, trailing_text = (
        html if unclosed_comment_start < 0 else html[:unclosed_comment_start]
    ).rpartition(">")
    return _NUMERIC_CHAR_REFERENCE.sub(
        r"&#\1",
        markup.replace("<![", "<!_") + separator + trailing_text.replace("<", "&lt;"),
    )


@dataclass(slots=True)
class _OpenTag:
    tag: str
    element: Element
    opens_element: bool
    is_hidden: bool
    is_link: bool


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.elements = [Element("html", None)]
        self.blocks = []
        self._stack = [_OpenTag("", self.elements[0], True, False, False)]
        self._open = Counter()
        self._pieces = []
        self._link_chars = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        while not self._stack[-1].is_hidden and tag in _IMPLICITLY_CLOSED_BY.get(
            self._stack[-1].element.tag, ()
        ):
            self.handle_endtag(self._stack[-1].element.tag)
        if tag == "hr" or (tag == "br" and self._after_break):
            self.end_block()
        elif tag == "br":
            self._pieces.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        parent, attributes = self._stack[-1], dict(attrs)
        is_hidden = (
            parent.is_hidden
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _is_hidden_style(attributes.get("style") or "")
        )
        opens_element = tag in _BLOCK_TAGS and not is_hidden
        element = (
            self._new_element(tag, attributes) if opens_element else parent.element
        )
        is_link = "href" in attributes if tag == "a" else parent.is_link
        self._stack.append(
            _OpenTag(tag, element, opens_element, bool(is_hidden), is_link)
        )
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        target_open_count = self._open[tag] - 1
        while self._open[tag] > target_open_count >= 0:
            if self._stack[-1].opens_element:
                self.end_block()
            self._open[self._stack.pop().tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden:
            self._pieces.append(data)
            self._link_chars += len(data.strip()) if self._stack[-1].is_link else 0
            self._after_break &= data.isspace()

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self.blocks.append(
                Block(text, min(self._link_chars, len(text)), self._stack[-1].element)
            )
        self._pieces, self._link_chars, self._after_break = [], 0, False

    def _new_element(self, tag: str, attributes: dict[str, str | None]) -> Element:
        self.end_block()
        attr_tokens = " ".join(
            attributes.get(name) or "" for name in ("class", "id", "role", "itemprop")
        ).split()
        keywords = {
            tag,
            *(
                word.lower()
                for token in attr_tokens
                if not _is_modifier_class(token)
                for word in _split_attribute_words(token)
            ),
        }
        in_article = (
            keywords & _ARTICLE_KEYWORDS or self._open["article"] or self._open["main"]
        )
        is_page_header = "header" in keywords and not in_article
        is_boilerplate = tag != "body" and (
            is_page_header or bool(keywords & _BOILERPLATE_KEYWORDS)
        )
        is_article = (
            tag != "body" and not is_boilerplate and bool(keywords & _ARTICLE_KEYWORDS)
        )
        parent = self._stack[-1].element
        self.elements.append(
            Element(tag, parent, parent.depth + 1, is_article, is_boilerplate)
        )
        return self.elements[-1]
