"""Resolve an element's style from its tag, its attributes and the page's own CSS."""

import math
import re
from collections.abc import Collection, Iterable, Iterator
from itertools import count
from typing import NamedTuple

from brontide.llm.html_tree import Element

# Elements whose content a browser does not render.
UNRENDERED = frozenset(
    """audio canvas colgroup datalist defs desc iframe metadata noembed noframes noscript rp script
    style template title video""".split()
)

_DECLARATION = re.compile(
    r"(?<![\w-])(display|visibility|white-space|list-style|text-align)(?:-type)?\s*+:\s*+([\w-]+)"
    r"(\s*+!\s*+important)?"
)
_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_COMPOUND = r"(?:\*|[.#]?[\w-]++)(?:[.#][\w-]++)*+"
_SELECTOR = re.compile(rf"{_COMPOUND}(?:(?:\s*+>\s*+|\s++){_COMPOUND})*+")
_SELECTOR_STEP = re.compile(rf"(>?)\s*+({_COMPOUND})")
_NAME = re.compile(r"[.#]?[\w-]++")

# A ``type`` statement would be pickled by name, forcing executors to import this package.
Style = dict[str, str]


class _Declaration(NamedTuple):
    """A CSS declaration. Instances sort in ascending order of cascade precedence."""

    important: bool
    specificity: tuple[float, ...]
    order: int
    key: str
    value: str


class _SelectorTrieNode:
    """A node in a style sheet's selector trie, reached by matching a compound selector.

    Edges for the descendant and child combinators are indexed by one of the simple selectors they
    require, so an element is only tested against selectors that could match it.
    """

    def __init__(self) -> None:
        self.declared: dict[str, _Declaration] = {}
        self.descendants: dict[str, dict[frozenset[str], _SelectorTrieNode]] = {}
        self.children: dict[str, dict[frozenset[str], _SelectorTrieNode]] = {}


class StyleSheet:
    """A page's unconditional CSS rules with tag, class, id, child and descendant selectors."""

    def __init__(self, sources: Iterable[str], body: Element) -> None:
        self._start = _SelectorTrieNode()
        self._order = count()
        self._declared: dict[Element, Collection[_Declaration]] = {}
        for source in sources:
            for selectors, block in _top_level_rules(source):
                declarations = _resolve_cascade(self._declarations(block)).values()
                for selector in map(str.strip, selectors.split(",")):
                    if _SELECTOR.fullmatch(selector):
                        self._add_rule(selector, declarations)
        if self._start.descendants:
            self._match(body)

    def style_of(self, element: Element) -> Style:
        """Return the element's cascaded properties, excluding inherited ones."""
        attributes, declared = element.attributes, self._declared.get(element, ())
        if (
            "hidden" in attributes
            or element.tag == "dialog"
            and "open" not in attributes
        ):
            return {"display": "none"}
        if "style" in attributes:
            declared = _resolve_cascade(
                [*declared, *self._declarations(attributes["style"])]
            ).values()
        return {declaration.key: declaration.value for declaration in declared}

    def _declarations(self, block: str) -> Iterator[_Declaration]:
        """Parse a declaration block with inline-style specificity, which outranks any selector."""
        for key, value, important in _DECLARATION.findall(block.lower()):
            yield _Declaration(
                bool(important), (math.inf,), next(self._order), key, value
            )

    def _add_rule(self, selector: str, declarations: Iterable[_Declaration]) -> None:
        node = self._start
        for is_child, compound in _SELECTOR_STEP.findall(selector):
            names = [
                name if name[0] in ".#" else name.lower()
                for name in _NAME.findall(compound)
            ]
            index = node.children if is_child else node.descendants
            edges = index.setdefault(names[-1] if names else "*", {})
            node = edges.setdefault(frozenset(names), _SelectorTrieNode())
        specificity = (
            selector.count("#"),
            selector.count("."),
            len(_NAME.findall(selector)),
        )
        rule_declarations = (
            decl._replace(specificity=specificity) for decl in declarations
        )
        node.declared = _resolve_cascade([*node.declared.values(), *rule_declarations])

    def _match(self, body: Element) -> None:
        """Match selectors top-down, tracking the trie nodes matched by ancestors and the parent."""
        root = Element("html")
        root.children.append(body)
        stack = [(root, {self._start}, set())]
        while stack:
            element, ancestor_nodes, parent_nodes = stack.pop()
            names = _simple_selectors(element)
            indexes = [
                *(node.descendants for node in ancestor_nodes),
                *(node.children for node in parent_nodes),
            ]
            candidates = (
                edge
                for index in indexes
                for name in names
                for edge in index.get(name, {}).items()
            )
            matched = {node for required, node in candidates if required <= names}
            if matched:
                declared = (decl for node in matched for decl in node.declared.values())
                self._declared[element] = _resolve_cascade(declared).values()
                ancestor_nodes = ancestor_nodes | {
                    node for node in matched if node.descendants
                }
            stack += ((child, ancestor_nodes, matched) for child in element.elements())


def _simple_selectors(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}


def _resolve_cascade(declarations: Iterable[_Declaration]) -> dict[str, _Declaration]:
    return {declaration.key: declaration for declaration in sorted(declarations)}


def _top_level_rules(source: str) -> Iterator[tuple[str, str]]:
    """Yield ``(selectors, block)`` for rules that affect text, skipping those inside at-rules."""
    if not _DECLARATION.search(source.lower()):
        return
    depth, selectors = 0, ""
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", source)):
        if brace == "{":
            selectors = text.rpartition(";")[2] if depth == 0 else ""
            depth += 1
        elif depth:
            if depth == 1 and _DECLARATION.search(text.lower()):
                yield selectors, text
            depth -= 1
