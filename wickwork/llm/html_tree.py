"""A lenient HTML tree builder that inserts implied tags and drops hidden text."""

import re
from html import unescape

from wickwork.llm.html_styles import HIDING_STYLES, StyleSheet

# Element categories, based on the parsing and rendering sections of the HTML standard.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
TABLE_SECTION_TAGS = frozenset("tbody tfoot thead".split())
BLOCK_TAGS = HEADING_TAGS.union(
    LIST_TAGS,
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li listing main nav p pre search section summary table xmp".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
_NON_RENDERED_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript object rp script style "
    "template title video".split()
)
_TABLE_CONTAINER_TAGS = TABLE_SECTION_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = TABLE_SECTION_TAGS | CELL_TAGS | {"caption", "tr"}
_SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}
_LIST_ITEM_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS - {"address", "div", "p"}
_BLOCK_SCOPE_TAGS = _SCOPE_TAGS | BLOCK_TAGS

# A start tag closes an open element of the first set, unless one of the second set lies in between.
_IMPLIED_END_RULES = {
    "a": ({"a"}, _BLOCK_SCOPE_TAGS),
    "li": ({"li"}, _LIST_ITEM_SCOPE_TAGS),
    **dict.fromkeys(["dd", "dt"], ({"dd", "dt"}, _LIST_ITEM_SCOPE_TAGS)),
    **dict.fromkeys(["optgroup", "option"], ({"option"}, _SCOPE_TAGS | {"select"})),
    **dict.fromkeys(["rp", "rt"], ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
}

# As in browsers, elements nested beyond this depth become siblings.
MAX_DEPTH = 128

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))"""
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?"""
    r"""|<[!?/][^>]*+>?""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_EMPTY_STYLESHEET = StyleSheet()


class Element:
    """An HTML element with its attributes, style and children (elements and strings)."""

    def __init__(
        self,
        tag: str,
        raw_attrs: str = "",
        parent: "Element | None" = None,
        sheet: StyleSheet = _EMPTY_STYLESHEET,
    ):
        self.tag = tag
        self.children = []
        self.attributes = {}
        for name, *value in _ATTRIBUTE.findall(raw_attrs.lower()):
            self.attributes.setdefault(name, "".join(value))
        self.style = sheet.style(tag, self.attributes)

        hidden = "hidden" in self.attributes or (
            tag == "dialog" and "open" not in self.attributes
        )
        self.absent = (
            tag in _NON_RENDERED_TAGS
            or self.style.get("display", "none" if hidden else "") == "none"
        )
        self.folded = tag == "details" and "open" not in self.attributes
        self.invisible = self.style.get("visibility") in HIDING_STYLES["visibility"]
        self.foreign = tag in ("math", "svg")
        if parent:
            self.absent |= parent.absent or (parent.folded and tag != "summary")
            self.invisible |= (
                parent.invisible and self.style.get("visibility") != "visible"
            )
            self.foreign |= parent.foreign


class TreeBuilder:
    """Parses ``html`` into a tree of visible content (``root``) and extracts the page's ``title``.

    ``css`` lists the page's embedded style sheets. They may appear after the elements they hide, so they
    only take effect when passed as ``sheet`` in a second parse.
    """

    def __init__(self, html: str, sheet: StyleSheet = _EMPTY_STYLESHEET):
        self.root = Element("")
        self.title = None
        self.css = []
        self._open, self._sheet = [self.root], sheet
        html = html.replace("\r\n", "\n").replace("\0", "").removeprefix("\N{BOM}")
        pos = 0
        while match := _MARKUP.search(html, pos):
            self._text(_decode_entities(html[pos : match.start()]))
            pos, tag = match.end(), (match[2] or "").lower()
            if match[1]:
                self._end(tag)
            elif tag and self._start(tag, match[3]) and tag in _RAW_TEXT_TAGS:
                content_end = (
                    re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
                    .search(html, pos)
                    .start()
                )
                content, pos = html[pos:content_end], content_end
                if tag == "title" and self.title is None and not self._open[-1].foreign:
                    self.title = " ".join(_decode_entities(content).split())
                if tag == "style" and not self._find({"template"}, set()):
                    is_screen_media = self._open[-1].attributes.get("media", "") in (
                        "",
                        "all",
                        "screen",
                    )
                    self.css.append(
                        content if is_screen_media else f"@media {{{content}}}"
                    )
                self._text(_decode_entities(content) if tag == "textarea" else content)
        self._text(_decode_entities(html[pos:]))

    def _text(self, text: str) -> None:
        parent = self._open[-1]
        if text and not (parent.absent or parent.invisible or parent.folded):
            self._attach(text)

    def _attach(self, child: Element | str) -> None:
        self._open[min(len(self._open), MAX_DEPTH) - 1].children.append(child)

    def _start(self, tag: str, raw_attrs: str = "") -> bool:
        """Handle a start tag and any tags it implies. Return whether the element stays open."""
        if tag in ("head", "colgroup") or (
            tag in _TABLE_PART_TAGS and not self._make_room_in_table(tag)
        ):
            return False
        if tag in _IMPLIED_END_RULES:
            self._close(*_IMPLIED_END_RULES[tag])
        if tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._open.pop()
        element = Element(tag, raw_attrs, self._open[-1], self._sheet)
        if not element.absent:
            self._attach(element)
        if tag in _VOID_TAGS or (element.foreign and raw_attrs.endswith("/")):
            return False
        self._open.append(element)
        return True

    def _make_room_in_table(self, tag: str) -> bool:
        """Close elements that cannot contain this table tag, and open any implied row or section."""
        container_tags = (
            _TABLE_CONTAINER_TAGS
            if tag in CELL_TAGS
            else TABLE_SECTION_TAGS | {"table"} if tag == "tr" else {"table"}
        )
        if not (depth := self._find(container_tags, {"template"})):
            return False
        del self._open[depth + 1 :]
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._start("tr")
        elif tag == "tr" and self._open[-1].tag == "table":
            self._start("tbody")
        return True

    def _end(self, tag: str) -> None:
        if tag == "br" or (tag == "p" and not self._find({"p"}, _SCOPE_TAGS)):
            self._start(tag)
        if tag in _TABLE_PART_TAGS or tag == "table":
            self._close({tag}, {"table", "template"})
        elif tag in _BLOCK_SCOPE_TAGS or tag in _NON_RENDERED_TAGS:
            scope_tags = (
                set()
                if tag == "template"
                else (
                    _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS - {"button"}
                )
            )
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope_tags)
        elif tag not in ("body", "html") and not self._close({tag}, _BLOCK_SCOPE_TAGS):
            # For misnested tags like <b><p></b>, close the inline element and leave the block open.
            if depth := self._find({tag}, _SCOPE_TAGS):
                del self._open[depth]

    def _close(self, tags: set[str], scope_tags: set[str]) -> bool:
        if depth := self._find(tags, scope_tags):
            if depth >= MAX_DEPTH and self._open[depth].tag in _BLOCK_SCOPE_TAGS:
                self._attach(Element("div"))
            del self._open[depth:]
        return depth > 0

    def _find(self, tags: set[str], scope_tags: set[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if none is in scope."""
        for depth in range(
            len(self._open) - 1, max(len(self._open) - MAX_DEPTH, 0), -1
        ):
            if self._open[depth].tag in tags:
                return depth
            if self._open[depth].tag in scope_tags:
                break
        return 0


def _decode_entities(text: str) -> str:
    return (
        unescape(_OVERSIZED_CHAR_REF.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
