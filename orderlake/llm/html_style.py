"""Resolve the embedded and inline CSS that affects text visibility and layout.

Only simple selectors (tag, class and id) are applied. All other rules are conditional: they depend
on an element's context, its state or the media. Conditional rules never hide text, and if one
might show an element that an unconditional rule hides, the element is treated as visible.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from orderlake.llm.html_tree import Element

# CSS properties that affect plain-text rendering, and the values that hide text.
_PROPERTIES = frozenset(("display", "text-align", "visibility", "white-space"))
_HIDDEN_VALUES = frozenset(("collapse", "hidden", "none"))

_COMMENT = re.compile(r"/\*.*?(?:\*/|\Z)|<!--|-->", re.DOTALL)
_UP_TO_BRACE = re.compile(r"([^{}]*+)([{}]|\Z)")
_NAME = re.compile(r"[.#]?[\w-]++")
_PLAIN_SELECTOR = re.compile(rf"(?:{_NAME.pattern})++")
_CONDITION = re.compile(r"\[[^]]*+]?|:++[\w-]*+(?:\([^)]*+\)?)?")
_COMBINATOR = re.compile(r"[\s>+~]")


class _Declaration(NamedTuple):
    """A CSS declaration that sorts by cascade precedence, lowest first."""

    is_important: bool
    is_inline: bool
    specificity: tuple[int, ...]
    place: int
    name: str
    value: str


class _Rule(NamedTuple):
    names: frozenset[str]
    is_certain: bool
    declaration: _Declaration


class PageStyles:
    """Rules from a page's ``style`` elements, each indexed by one tag, class or id it selects."""

    def __init__(self, body: Element):
        self._rules: dict[str, list[_Rule]] = defaultdict(list)
        declarations = (
            (selectors, is_top_level and is_for_any_screen, declaration)
            for stylesheet, is_for_any_screen in _iter_stylesheets(body)
            for selectors, block, is_top_level in _parse_rules(stylesheet)
            for declaration in _parse_declarations(block)
        )
        for position, (
            selectors,
            always_applies,
            (name, value, is_important),
        ) in enumerate(declarations):
            for selector in map(str.strip, selectors.split(",")):
                names = _parse_selector_subject(selector)
                is_unconditional = always_applies and bool(
                    _PLAIN_SELECTOR.fullmatch(selector)
                )
                if names and (is_unconditional or value not in _HIDDEN_VALUES):
                    specificity = (selector.count("#"), selector.count("."), len(names))
                    declaration = _Declaration(
                        is_important, False, specificity, position, name, value
                    )
                    self._rules[min(names)].append(
                        _Rule(names, is_unconditional, declaration)
                    )

    def of(self, element: Element) -> dict[str, str]:
        """Resolve an element's style from matching rules and inline CSS, without inheritance."""
        if not self._rules and "style" not in element.attributes:
            return {}
        rules = self._selecting(element)
        conditional_properties = {
            rule.declaration.name for rule in rules if not rule.is_certain
        }
        candidates = [
            declaration
            for _, is_unconditional, declaration in rules
            if is_unconditional
            and not (
                declaration.value in _HIDDEN_VALUES
                and declaration.name in conditional_properties
            )
        ]
        inline = _parse_declarations(element.attributes.get("style", ""))
        for position, (name, value, is_important) in enumerate(inline):
            candidates.append(
                _Declaration(is_important, True, (), position, name, value)
            )
        return {
            declaration.name: declaration.value for declaration in sorted(candidates)
        }

    def _selecting(self, element: Element) -> list[_Rule]:
        # Ignore rules on the body: a page that hides it relies on a script to show it again.
        if element.tag == "body":
            return []
        classes = (f".{name}" for name in element.attributes.get("class", "").split())
        names = {element.tag, f"#{element.attributes.get('id', '')}", *classes}
        return [
            rule
            for name in names
            for rule in self._rules.get(name, ())
            if rule.names <= names
        ]


def _iter_stylesheets(body: Element) -> Iterator[tuple[str, bool]]:
    """Yield each stylesheet in document order, and whether it applies to all screens."""
    stack = [body]
    while stack:
        element = stack.pop()
        if element.tag == "style":
            media = element.attributes.get("media", "").strip().lower()
            yield "".join(element.children), media in ("", "all", "screen")
        elif element.tag != "template":
            stack += [
                child
                for child in reversed(element.children)
                if not isinstance(child, str)
            ]


def _parse_rules(stylesheet: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(selectors, declaration block, is_top_level)`` for each rule."""
    selector_stack: list[str] = []
    for text, brace in _UP_TO_BRACE.findall(_COMMENT.sub("", stylesheet)):
        if brace == "{":
            selector_stack.append(text.rpartition(";")[2])
        elif selector_stack:
            yield selector_stack.pop(), text, not selector_stack


def _parse_declarations(block: str) -> Iterator[tuple[str, str, bool]]:
    """Yield ``(name, value, is_important)`` for each declaration of a supported property."""
    for declaration in block.lower().split(";"):
        name, _, raw_value = declaration.partition(":")
        value, _, priority = map(str.strip, raw_value.partition("!"))
        if value and name.strip() in _PROPERTIES:
            yield name.strip(), value, priority == "important"


def _parse_selector_subject(selector: str) -> frozenset[str]:
    """Return the tag, classes and id that a selector requires of its target element."""
    names = _NAME.findall(_COMBINATOR.split(_CONDITION.sub("", selector))[-1])
    return frozenset(name if name[0] in ".#" else name.lower() for name in names)
