"""A lenient HTML tree builder that implements the HTML standard's implied tags where they affect text placement.

Parsing takes linear time for any input. Implicitly closed formatting elements are not reopened, so their styles end
where they were closed.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape

# As in browsers, elements nested deeper than this become siblings.
MAX_DEPTH = 200


def tags(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID = tags(
    "area base br col embed frame hr img input link meta param source track wbr"
)
RAW_TEXT = tags("iframe noembed noframes noscript script style textarea title xmp")
METADATA = tags("base link meta noscript script style template title")
HEADINGS = tags("h1 h2 h3 h4 h5 h6")
LISTS = tags("dir menu ol ul")
CELLS = tags("td th")
SECTIONS = tags("thead tbody tfoot")
TABLE_CONTAINERS = SECTIONS | tags("table tr")
TABLE_PARTS = CELLS | SECTIONS | tags("caption tr")
FOREIGN = tags("math svg")
BLOCKS = (
    HEADINGS
    | LISTS
    | tags(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure footer form "
        "header hgroup hr legend li listing main nav p plaintext pre search section summary table xmp"
    )
)

# Scope boundaries: a search of the open element stack stops at these tags.
_TABLE_SCOPE = tags("table template")
_SCOPE = _TABLE_SCOPE | CELLS | tags("button caption marquee object")

# Maps a start tag to (tags it implicitly closes, scope boundaries for the search).
_IMPLIED_ENDS = {
    "li": (tags("li"), _SCOPE | LISTS),
    **dict.fromkeys(("dd", "dt"), (tags("dd dt"), _SCOPE | {"dl"})),
    **dict.fromkeys(("option", "optgroup"), (tags("option"), _SCOPE | {"select"})),
    **dict.fromkeys(("rp", "rt"), (tags("rp rt"), _SCOPE | {"ruby"})),
    "a": (tags("a"), _SCOPE | BLOCKS),
    "button": (tags("button"), _SCOPE),
    "table": (tags("table"), _SCOPE),
}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"?|=\s*+'[^']*+'?|[^>=]++|=)*+)(>?)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT
}
_NUMERIC_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``strays`` holds table content outside any cell, rendered before the table (foster parenting)."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list[Element | str] = field(default_factory=list)
    strays: list[Element | str] | None = None


def _decode_entities(text: str) -> str:
    # Truncate numeric references: eight digits already exceed the Unicode range, and int() rejects thousands of digits.
    return unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    matches = reversed(_ATTRIBUTE.findall(raw_attributes))
    return {
        name.lower(): _decode_entities(double or single or unquoted)
        for name, double, single, unquoted in matches
    }


class _TreeBuilder:
    def __init__(self) -> None:
        self.head = Element("head")
        self.body = Element("body")
        self.root = Element("html", children=[self.head, self.body])
        self.open = [self.body]
        self.open_tags: Counter[str] = Counter()

    def find(self, target_tags: Collection[str], scope: Collection[str]) -> int:
        """Return the depth of the innermost open element in scope that matches ``target_tags``, or 0 if none does."""
        if any(self.open_tags[tag] for tag in target_tags):
            for depth in range(len(self.open) - 1, 0, -1):
                if self.open[depth].tag in target_tags:
                    return depth
                if self.open[depth].tag in scope:
                    break
        return 0

    def close_from(self, depth: int) -> None:
        while 0 < depth < len(self.open):
            self.open_tags[self.open.pop().tag] -= 1

    def append(self, node: Element | str) -> None:
        parent = self.open[-1]
        is_text = isinstance(node, str)
        if (
            parent is self.body
            and not parent.children
            and (node.isspace() if is_text else node.tag in METADATA)
        ):
            self.head.children.append(node)
        elif parent.tag in TABLE_CONTAINERS and (
            is_text or node.tag not in TABLE_PARTS
        ):
            self.open[self.find(("table",), ())].strays.append(node)
        else:
            parent.children.append(node)

    def push(
        self, tag: str, attributes: dict[str, str], is_empty: bool = False
    ) -> None:
        if len(self.open) > MAX_DEPTH and tag not in TABLE_PARTS:
            self.close_from(MAX_DEPTH)
        element = Element(tag, attributes, [], [] if tag == "table" else None)
        self.append(element)
        if not is_empty:
            self.open.append(element)
            self.open_tags[tag] += 1

    def start_table_part(self, tag: str, attributes: dict[str, str]) -> None:
        """Open a table part, first closing any open elements inside its parent or creating the parent if missing."""
        table_depth = self.find(("table",), _TABLE_SCOPE)
        if not table_depth:
            self.append(" ")
            return
        parent_tags, implied_tag = (
            (("tr",), "tr")
            if tag in CELLS
            else (SECTIONS, "tbody") if tag == "tr" else ((), None)
        )
        if parent_depth := (
            self.find(parent_tags, _TABLE_SCOPE) if implied_tag else table_depth
        ):
            self.close_from(parent_depth + 1)
        else:
            self.start_table_part(implied_tag, {})
        self.push(tag, attributes)

    def start(self, tag: str, raw_attributes: str) -> None:
        attributes = _parse_attributes(raw_attributes) if raw_attributes else {}
        if tag in ("html", "body"):
            element = self.root if tag == "html" else self.body
            element.attributes = attributes | element.attributes
        elif tag in TABLE_PARTS:
            self.start_table_part(tag, attributes)
        elif tag not in ("head", "colgroup"):
            if tag in _IMPLIED_ENDS:
                self.close_from(self.find(*_IMPLIED_ENDS[tag]))
            if tag in BLOCKS:
                self.close_from(self.find(FOREIGN, ("foreignobject",)))
                self.close_from(self.find(("p",), _SCOPE))
            if tag in HEADINGS and self.open[-1].tag in HEADINGS:
                self.close_from(len(self.open) - 1)
            is_self_closing = raw_attributes.endswith("/") and (
                tag in FOREIGN or self.find(FOREIGN, ()) > 0
            )
            self.push(tag, attributes, tag in VOID or is_self_closing)

    def end(self, tag: str) -> None:
        if tag == "br" or tag == "p" and not self.find(("p",), _SCOPE):
            self.push(tag, {}, is_empty=True)
        elif tag == "template":
            self.close_from(self.find((tag,), ()))
        elif tag == "table" or tag in TABLE_PARTS:
            self.close_from(self.find((tag,), _TABLE_SCOPE))
        elif tag in BLOCKS or tag in _SCOPE:
            scope = _SCOPE | LISTS if tag == "li" else _SCOPE
            self.close_from(self.find(HEADINGS if tag in HEADINGS else (tag,), scope))
        elif depth := self.find((tag,), _SCOPE):
            self.end_inline(depth)

    def end_inline(self, depth: int) -> None:
        """Close an inline element. Nested blocks stay open, and content after them is placed outside the element."""
        while depth < len(self.open) and self.open[depth].tag not in BLOCKS:
            self.open_tags[self.open.pop(depth).tag] -= 1


def parse(html: str) -> tuple[Element, list[str]]:
    """Parse a page into its root ``html`` element, which always has a head and a body, and its screen style sheets."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, stylesheets, pos = _TreeBuilder(), [], 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.append(_decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        is_end_tag, tag, raw_attributes, is_complete = markup.groups()
        if not is_complete:
            continue
        tag = tag.lower()
        if is_end_tag:
            builder.end(tag)
            continue
        builder.start(tag, raw_attributes)
        if tag in ("listing", "pre", "textarea") and html.startswith("\n", pos):
            pos += 1
        if (tag in RAW_TEXT or tag == "plaintext") and builder.open[-1].tag == tag:
            text_end = (
                _RAW_TEXT_ENDS[tag].search(html, pos).start()
                if tag in RAW_TEXT
                else len(html)
            )
            text, pos = html[pos:text_end], text_end
            builder.append(
                _decode_entities(text) if tag in ("textarea", "title") else text
            )
            if tag == "style" and builder.open[-1].attributes.get(
                "media", ""
            ).lower() in ("", "all", "screen"):
                stylesheets.append(text)
    if pos < len(html):
        builder.append(_decode_entities(html[pos:]))
    return builder.root, stylesheets
