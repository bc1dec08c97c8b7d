"""The subset of CSS that controls text visibility, line breaks and list markers.

Embedded style sheets are supported for tag, class, id and attribute selectors with descendant or child combinators.
Selectors with sibling combinators or pseudo-classes, conditional rules and linked style sheets are ignored.

Selectors are stored in a trie that is traversed along with the DOM, so matching never scans an element's ancestors.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

from tallylake.llm.html_tree import BLOCKS, Element, tags

# Elements whose content is not rendered as text by a browser with scripting enabled.
UNRENDERED = tags(
    "audio canvas datalist defs desc head iframe metadata noembed noframes noscript "
    "rp script style template title video"
)
PREFORMATTED = tags("listing plaintext pre textarea xmp")
BLOCK_DISPLAY_TAGS = BLOCKS | tags("body caption html optgroup option")

DESCENDANT, CHILD, ANY = " ", ">", "*"

_PROPERTY = re.compile(
    r"(?:^|;)\s*+(display|visibility|opacity|white-space|text-align|list-style)(?:-type)?\s*+:\s*+([^;!]++)(!?)"
)
_SELECTOR_PART = re.compile(
    r"""(?P<combinator>\s*+>\s*+|\s++)|(?P<qualifier>[.#][\w-]++)|(?P<tag>[\w-]++|\*)"""
    r"""|\[(?P<attribute>[\w-]++)(?:=(?P<value>[\w-]++|"[^"]*+"|'[^']*+'))?]|."""
)
_ARGUMENTS = re.compile(r"\([^()]*+\)")
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")

# (!important flag, selector specificity, source order, value). The greatest tuple takes precedence.
Declaration = tuple[bool, int, int, str]
_SPECIFICITY = {"#": 2**32, ".": 2**16, "[": 2**16, DESCENDANT: 0, CHILD: 0, ANY: 0}
_INLINE_SPECIFICITY = 2**48


def _parse_declarations(
    source: str, specificity: int, source_order: int
) -> dict[str, Declaration]:
    matches = sorted(_PROPERTY.findall(source.lower()), key=lambda groups: groups[2])
    return {
        name: (bool(important), specificity, source_order, value.rstrip())
        for name, value, important in matches
    }


def _cascade(*blocks: dict[str, Declaration]) -> dict[str, Declaration]:
    return dict(
        sorted(entry for declarations in blocks for entry in declarations.items())
    )


def _parse_top_level_rules(stylesheets: Iterable[str]) -> Iterator[tuple[str, str]]:
    for stylesheet in stylesheets:
        depth, selectors = 0, ""
        for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", stylesheet)):
            if brace == "{":
                selectors = selectors if depth else text.rpartition(";")[2].strip()
                depth += 1
            elif depth:
                depth -= 1
                if not depth and not selectors.startswith("@"):
                    yield selectors, text


def _path(selector: str) -> list[str]:
    """Split a selector into simple selectors and combinators. Return an empty list for unsupported syntax."""
    path = []
    for part in _SELECTOR_PART.finditer(selector.strip()):
        if part.lastgroup is None:
            return []
        if part["attribute"]:
            value = "=" + part["value"].strip("\"'") if part["value"] else ""
            path.append(f"[{part['attribute'].lower()}{value}]")
        else:
            path.append(part["qualifier"] or part[0].strip().lower() or DESCENDANT)
    return path


def _selector_features(element: Element) -> list[str]:
    """Return the simple selectors that match an element, in the format used by ``_path``."""
    attributes = element.attributes
    classes = [f".{name}" for name in attributes.get("class", "").split()]
    attr_selectors = [
        selector
        for name, value in attributes.items()
        for selector in (f"[{name}]", f"[{name}={value}]")
    ]
    return [ANY, element.tag, f"#{attributes.get('id', '')}", *classes, *attr_selectors]


@dataclass(slots=True, eq=False)
class _SelectorTrieNode:
    """A trie node holding the declarations of the selectors that end at it."""

    onward: dict[str, _SelectorTrieNode] = field(default_factory=dict)
    declared: dict[str, Declaration] = field(default_factory=dict)


@dataclass(slots=True, eq=False)
class Styles:
    """Selector matching state inside an element: the active trie nodes for its ``descendants`` and ``children``."""

    asked: set[str]
    descendants: set[_SelectorTrieNode]
    children: set[_SelectorTrieNode]
    _matches: dict[frozenset[str], tuple[dict[str, Declaration], Styles | None]] = (
        field(default_factory=dict)
    )

    @classmethod
    def of(cls, stylesheets: Iterable[str]) -> Styles:
        root, selector_parts = _SelectorTrieNode(), set()
        for source_order, (selectors, body) in enumerate(
            _parse_top_level_rules(stylesheets)
        ):
            declarations = _parse_declarations(body, 0, source_order)
            for path in (
                filter(None, map(_path, _ARGUMENTS.sub("()", selectors).split(",")))
                if declarations
                else ()
            ):
                node, specificity = root, sum(
                    _SPECIFICITY.get(part[0], 1) for part in path
                )
                for part in path:
                    node = node.onward.setdefault(part, _SelectorTrieNode())
                ranked = {
                    name: (entry[0], specificity, *entry[2:])
                    for name, entry in declarations.items()
                }
                node.declared = _cascade(node.declared, ranked)
                selector_parts.update(path)
        return cls(selector_parts, {root}, set())

    def _match(
        self, features: frozenset[str]
    ) -> tuple[dict[str, Declaration], Styles | None]:
        """Return the declarations matching an element's features, and its children's state (None if unchanged)."""
        matched, frontier = [], self.descendants | self.children
        while frontier := [
            node.onward[feature]
            for node in frontier
            for feature in node.onward.keys() & features
        ]:
            matched += frontier
        descendants, children = (
            {n.onward[kind] for n in matched if kind in n.onward}
            for kind in (DESCENDANT, CHILD)
        )
        is_unchanged = descendants <= self.descendants and children == self.children
        child_styles = (
            None
            if is_unchanged
            else Styles(self.asked, self.descendants | descendants, children)
        )
        return _cascade(*(node.declared for node in matched)), child_styles

    def enter(self, element: Element) -> tuple[dict[str, str], Styles]:
        """Return the element's own properties, always including ``display``, and the state for its children."""
        tag, attributes = element.tag, element.attributes
        if tag in UNRENDERED:
            return {"display": "none"}, self
        is_hidden = (
            "hidden" in attributes or tag == "dialog" and "open" not in attributes
        )
        style = {
            "display": (
                "none"
                if is_hidden
                else "block" if tag in BLOCK_DISPLAY_TAGS else "inline"
            )
        }
        if tag in PREFORMATTED:
            style["white-space"] = "pre"
        declarations, child_styles = {}, None
        if self.asked:
            features = frozenset(self.asked.intersection(_selector_features(element)))
            if features not in self._matches:
                self._matches[features] = self._match(features)
            declarations, child_styles = self._matches[features]
        if "style" in attributes:
            declarations = _cascade(
                declarations,
                _parse_declarations(attributes["style"], _INLINE_SPECIFICITY, 0),
            )
        for name, (*_, value) in declarations.items():
            style[name] = value
        if not style.get("opacity", "1").strip("0.%"):
            style["display"] = "none"
        return style, child_styles or self
