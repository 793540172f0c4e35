"""Parse possibly malformed HTML into a well-formed tree of block elements and text nodes."""

import html
import re
from dataclasses import dataclass, field

TEXT_TAG = "#text"
BOILERPLATE = "boilerplate"
ARTICLE = "article"
MAIN = "main"
MAX_DEPTH = 80

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p blockquote pre ul ol li dl dt dd figure figcaption caption address summary hgroup".split()
)
TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())
BOILERPLATE_TAGS = frozenset("nav aside header footer menu dialog".split())
CONTAINER_TAGS = frozenset(
    "div section article main form fieldset details center".split()
)
BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | BOILERPLATE_TAGS | CONTAINER_TAGS

_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTROL_TAGS = frozenset(
    "button select label svg object audio video canvas template".split()
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"tr", "td", "th"},
    "tbody": {"thead", "tbody", "tr", "td", "th"},
}
# Keywords in a class, id or role attribute that mark an element as boilerplate.
_BOILERPLATE_WORDS = frozenset(
    """ad ads adv advert adverts advertisement advertising banner promo sponsor sponsored
    nav navbar navigation menu menubar topbar breadcrumb breadcrumbs crumbs pagination pager toolbar
    header masthead footer foot contentinfo copyright legal disclaimer
    sidebar side aside rail widget complementary related recommended trending
    cookie cookies consent gdpr notice alert popup modal dialog newsletter subscribe signup login
    search share sharing social comment comments commentlist reply replies respond""".split()
)
# Prefixes of classes that describe a page's layout or topic, such as has-sidebar or tag-cookies.
_MODIFIER_PREFIXES = ("has-", "with-", "no-", "is-", "tag-", "category-")
_ARTICLE_HEADER = re.compile(r"\b(?:article|entry|post|story)[-_]+header\b")

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*>|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)(?:>|\Z)
    | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RELEVANT_ATTRIBUTE = re.compile(r"class|id|role|style|itemprop", re.IGNORECASE)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True)
class Element:
    """A block element or a text node.

    ``name`` is derived from the first class or the id, and ``role`` from the tag and attributes.
    For text nodes, ``link_chars`` is the number of characters of ``text`` that are inside links.
    """

    tag: str
    name: str = ""
    role: str = ""
    children: list["Element"] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_html(source: str) -> Element:
    """Parse HTML into a tree of the block elements that contain text.

    Missing end tags are inferred and unmatched ones are ignored. Inline tags are replaced by their
    text. Comments, scripts, styles and form controls are removed.
    """
    builder, offset = _TreeBuilder(), 0
    for token in _TOKEN.finditer(source):
        builder.add_text(source[offset : token.start()])
        offset = token.end()
        _, slash, tag, attributes = token.groups()
        if tag and slash:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
    builder.add_text(source[offset:])
    return builder.finish()


def _get_name_and_role(tag: str, attributes: str, in_article: bool) -> tuple[str, str]:
    """Derive an element's name and role from its tag and attributes."""
    parsed_attrs = {}
    if _RELEVANT_ATTRIBUTE.search(attributes):
        parsed_attrs = {
            key.lower(): "".join(values)
            for key, *values in _ATTRIBUTE.findall(attributes)
        }
    names = [
        name
        for name in parsed_attrs.get("class", "").split()
        if not name.startswith(_MODIFIER_PREFIXES)
    ]
    if tag not in HEADING_TAGS:
        names += parsed_attrs.get("id", "").split()
    hints = _ARTICLE_HEADER.sub("", " ".join([*names, parsed_attrs.get("role", "")]))
    words = {word.lower() for word in _WORD.findall(hints)}
    if tag in BOILERPLATE_TAGS and not _ARTICLE_HEADER.search(" ".join(names)):
        words.add(tag)
    if in_article:
        words.discard("header")
    name = "-".join(_WORD.findall(names[0])).lower() if names else ""

    is_hidden = "hidden" in parsed_attrs or parsed_attrs.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE.search(parsed_attrs.get("style", "")):
        return name, BOILERPLATE
    if tag == "main" or parsed_attrs.get("role") == "main":
        return name, MAIN
    if tag == "form" or words & _BOILERPLATE_WORDS:
        return name, BOILERPLATE
    return name, (
        ARTICLE if tag == "article" or parsed_attrs.get("role") == "article" else ""
    )


class _TreeBuilder:
    def __init__(self):
        self.open = [Element("html")]
        self.pieces = []
        self.link_chars = 0
        self.in_link = False
        # The inline tag whose content is being skipped, and its nesting depth.
        self.skipped, self.skip_depth = "", 0
        # Number of open blocks beyond MAX_DEPTH, which are flattened into their parent.
        self.flattened = 0

    def add_text(self, raw: str) -> None:
        if raw and not self.skip_depth:
            self.pieces.append(text := html.unescape(raw))
            self.link_chars += len(text) * self.in_link

    def start(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            if not (self.skip_depth and self.skipped == "template"):
                self._start_block(tag, attributes)
        elif tag == "br":
            self.add_text(" ")
        elif tag == "hr":
            self._end_text()
        elif (
            tag in _VOID_TAGS
            or tag in ("html", "head", "body")
            or attributes.endswith(('"/', " /"))
        ):
            return
        elif self.skip_depth:
            self.skip_depth += tag == self.skipped
        elif tag in _CONTROL_TAGS or self._is_inline_boilerplate(tag, attributes):
            self.skipped, self.skip_depth = tag, 1
        elif tag == "a":
            self.in_link = "href" in attributes.lower()

    def end(self, tag: str) -> None:
        if self.skip_depth and (tag not in BLOCK_TAGS or self.skipped == "template"):
            self.skip_depth -= tag == self.skipped
        elif tag == "a":
            self.in_link = False
        elif tag in BLOCK_TAGS and self.flattened:
            self._end_text()
            self.flattened -= 1
        elif tag in BLOCK_TAGS:
            open_tags = [element.tag for element in reversed(self.open)]
            if tag in open_tags or tag == "p":
                self._end_text()
            for _ in range(open_tags.index(tag) + 1 if tag in open_tags else 0):
                self._close()

    def finish(self) -> Element:
        self._end_text()
        while len(self.open) > 1:
            self._close()
        return self.open[0]

    def _is_inline_boilerplate(self, tag: str, attributes: str) -> bool:
        """Check whether an inline element is boilerplate.

        Elements in ``<pre>`` are exempt because syntax highlighters use classes such as "comment".
        """
        if self.open[-1].tag == "pre" or not _RELEVANT_ATTRIBUTE.search(attributes):
            return False
        return _get_name_and_role(tag, attributes, in_article=True)[1] == BOILERPLATE

    def _start_block(self, tag: str, attributes: str) -> None:
        self._end_text()
        while self.open[-1].tag in {
            "p",
            *HEADING_TAGS,
            *_IMPLICITLY_CLOSED_BY.get(tag, ()),
        }:
            self._close()
        if len(self.open) >= MAX_DEPTH:
            self.flattened += 1
            return
        in_article = any(element.role in (ARTICLE, MAIN) for element in self.open)
        self.open.append(Element(tag, *_get_name_and_role(tag, attributes, in_article)))

    def _end_text(self) -> None:
        if text := " ".join("".join(self.pieces).split()):
            text_node = Element(
                TEXT_TAG, text=text, link_chars=min(self.link_chars, len(text))
            )
            self.open[-1].children.append(text_node)
            self.in_link = False
        self.pieces, self.link_chars, self.skip_depth = [], 0, 0

    def _close(self) -> None:
        element = self.open.pop()
        if not element.children:
            return
        if not element.name and element.tag in ("div", "td"):
            element.name = _infer_name_from_content(element)
        self.open[-1].children.append(element)


def _infer_name_from_content(element: Element) -> str:
    """Derive a name that distinguishes unnamed containers by their first child.

    The name encodes the child's tag, whether its first text node is mostly link text, and whether
    it is a heading with no siblings.
    """
    first_child = leaf = element.children[0]
    while leaf.children:
        leaf = leaf.children[0]
    is_link = 2 * leaf.link_chars > len(leaf.text)
    is_heading_only = first_child.tag in HEADING_TAGS and len(element.children) == 1
    return (
        f":{first_child.tag.lstrip('#')}"
        + ":link" * is_link
        + ":alone" * is_heading_only
    )
