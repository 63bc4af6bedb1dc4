"""A lenient HTML tree builder that infers omitted tags.

It follows the HTML standard's parsing rules where they affect text placement. Any input produces
a tree in linear time.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise

# Element categories from the HTML standard.
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LISTS = frozenset("dir menu ol ul".split())
CELLS = frozenset(("td", "th"))
ROW_GROUPS = frozenset(("tbody", "tfoot", "thead"))
TABLE_PARTS = CELLS | ROW_GROUPS | {"caption", "tr"}
BLOCKS = HEADINGS.union(
    LISTS,
    """address article aside blockquote center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li listing main nav p pre search section summary
    table xmp""".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta source track wbr".split()
)
_RAW_TEXT_TAGS = (
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
# These tags do not affect the text, whether explicit or implied.
_IGNORED_TAGS = frozenset(("body", "colgroup", "head", "html"))
# Scope boundaries: a tag inside one of these cannot close an element outside it.
_SCOPE_TAGS = CELLS | {"button", "caption", "object", "table", "template"}
# These stay open when the end tag of a non-structural ancestor is encountered.
_STRUCTURAL_TAGS = BLOCKS | _SCOPE_TAGS
_FORMATTING_TAGS = frozenset(
    "a b big code em font i nobr s small strike strong tt u".split()
)
# To bound the work, a formatting element is left open if the nesting inside it exceeds this limit.
_MAX_MISNESTED = 16

# Start tag -> (open tags it implicitly closes, boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "a": (("a",), _STRUCTURAL_TAGS),
    "button": (("button",), _SCOPE_TAGS),
    "li": (("li",), LISTS | _SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("optgroup", "option"), (("option",), ("select",))),
    **dict.fromkeys(("rp", "rt"), (("rp", "rt"), ("ruby",))),
    **dict.fromkeys(HEADINGS, (HEADINGS, _STRUCTURAL_TAGS)),
}

_MARKUP = re.compile(
    r"""<(?: (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) >?
           | !--(?: -?> | .*?(?:--!?>|\Z) )
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integers with thousands of digits; eight digits already exceed the Unicode range.
_DECIMAL_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}


@dataclass
class Element:
    """An HTML element, with its text nodes and child elements in document order."""

    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)


def parse_html(html: str) -> Element:
    """Parse a page or fragment and return its body, ignoring comments and unmatched end tags."""
    html = (
        html.removeprefix("\ufeff")
        .replace("\r\n", "\n")
        .replace("\r", "\n")
        .replace("\0", "")
    )
    builder, pos = _TreeBuilder(), 0
    while markup := _MARKUP.search(html, pos):
        if markup.start() > pos:
            builder.add_text(_decode_entities(html[pos : markup.start()]))
        pos = markup.end()
        is_end_tag, tag, attributes = markup.groups()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if is_end_tag:
            builder.end(tag)
        elif builder.start(tag, attributes) and tag in _RAW_TEXT_END:
            text = html[pos : _RAW_TEXT_END[tag].search(html, pos).start()]
            builder.add_text(_decode_entities(text) if tag == "textarea" else text)
            pos += len(text)
    builder.add_text(_decode_entities(html[pos:]))
    return builder.body


class _TreeBuilder:
    """Builds the tree using a stack of open elements and an index of their depths by tag."""

    def __init__(self):
        self.body = Element("body")
        self._open = [self.body]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        self._open[-1].children.append(text)

    def start(self, tag: str, attributes: str) -> bool:
        """Apply implied end tags, add the element, and return whether it remains open."""
        if tag in TABLE_PARTS and not self._return_to_table(tag):
            return False
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        if tag in BLOCKS:
            self._close(("p",), _SCOPE_TAGS)
        self._push(Element(tag, _parse_attributes(attributes) if attributes else {}))
        if (
            tag in _VOID_TAGS
            or attributes.endswith("/")
            and self._depth(("math", "svg"))
        ):
            self._pop_to(len(self._open) - 1)
            return False
        return True

    def end(self, tag: str) -> None:
        """Close the matching element and its descendants. ``</br>`` or an unmatched ``</p>`` inserts one."""
        if tag == self._open[-1].tag:
            self._pop_to(len(self._open) - 1)
        elif tag == "br":
            self.start(tag, "")
        elif tag == "template":
            self._close((tag,), ())
        elif tag == "table" or tag in TABLE_PARTS:
            self._close((tag,), ("table", "template"))
        elif tag not in _STRUCTURAL_TAGS and tag not in ("math", "select", "svg"):
            if not self._close((tag,), _STRUCTURAL_TAGS) and tag in _FORMATTING_TAGS:
                self._lift_blocks(tag)
        elif (
            not self._close(HEADINGS if tag in HEADINGS else (tag,), _SCOPE_TAGS)
            and tag == "p"
        ):
            self._open[-1].children.append(Element(tag))

    def _lift_blocks(self, tag: str) -> None:
        """Close a misnested formatting element and reparent the open blocks inside it.

        The blocks stay open, with their existing content wrapped in a copy of the element.
        """
        depth = self._depth((tag,))
        if (
            depth <= self._depth(_SCOPE_TAGS)
            or len(self._open) - depth > _MAX_MISNESTED
        ):
            return
        nested = self._open[depth:]
        blocks = [
            parent.children.pop()
            for parent, child in pairwise(nested)
            if child.tag in BLOCKS
        ]
        self._pop_to(depth)
        for block in blocks:
            block.children = [Element(tag, nested[0].attributes, block.children)]
            self._push(block)

    def _return_to_table(self, tag: str) -> bool:
        """Pop to a valid parent for a table tag, inserting a row if a cell has none.

        Returns ``False`` if no table is in scope.
        """
        table_depth = self._depth(("table",))
        if table_depth <= self._depth(("template",)):
            return False
        parent_tags = (
            ROW_GROUPS | {"tr"} if tag in CELLS else ROW_GROUPS if tag == "tr" else ()
        )
        self._pop_to(max(table_depth, self._depth(parent_tags)) + 1)
        if tag in CELLS and self._open[-1].tag != "tr":
            self._push(Element("tr"))
        return True

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        depth = self._depth(tags)
        if not depth or depth < self._depth(boundary_tags):
            return False
        self._pop_to(depth)
        return True

    def _depth(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element matching ``tags``, or 0 if there is none."""
        max_depth = 0
        for tag in tags:
            if depths := self._depths.get(tag):
                max_depth = max(max_depth, depths[-1])
        return max_depth

    def _push(self, element: Element) -> None:
        self._open[-1].children.append(element)
        self._depths[element.tag].append(len(self._open))
        self._open.append(element)

    def _pop_to(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first occurrence of any duplicate."""
    return {
        name.lower(): "".join(value)
        for name, *value in reversed(_ATTRIBUTE.findall(text))
    }


def _decode_entities(text: str) -> str:
    """Decode HTML character references."""
    return unescape(_DECIMAL_CHAR_REF.sub(r"&#\1", text) if "&#" in text else text)
