"""HTML selectors and the per-document parser that applies them inside extraction tasks.

Nesting follows the source markup: an end tag closes the nearest open element with the same name and all its
descendants. Unmatched end tags are ignored, and elements still open at the end of the input are closed. Each
document is tokenized once into tags and text nodes, and an element is represented as a range of tag indices.
Pages from one site reuse the same few tags, so each task caches parsed tags and their selector matches.
"""

import html
import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

from estateflow.functions.text import WHITE_SPACE

# The HTML elements that never have content or an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)

# The first two branches are fast paths for simple tags; the later branches would produce the same matches.
_MARKUP = re.compile(
    r"""<(
        /[^>=]*+>
      | (?!script|style) [a-z][a-z0-9]*+ (?:>|(?:[ ][a-z-]++="[^"]*+")++>)
      | (?i:script)(?=[\s/>]) .*? (?:</(?i:script)\s*>|\Z)
      | (?i:style)(?=[\s/>]) .*? (?:</(?i:style)\s*>|\Z)
      | /?[a-zA-Z] (?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+ (?:>|\Z)
      | !-- .*? (?:-->|\Z)
      | [!?/] [^>]*+ (?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.VERBOSE,
)
_TAG = re.compile(r"(/?)([a-zA-Z][^\s/>]*+)(.*)>", re.ASCII | re.DOTALL)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
_LONG_ENTITY = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_CACHED_TAGS = 4096
_MAX_CACHED_CHARS = 2**20


def unescape(text: str) -> str:
    """Decode HTML entities. Numeric references too long for Python to parse are truncated but stay out of range."""
    return html.unescape(_LONG_ENTITY.sub(r"&#\1", text)) if "&" in text else text


@dataclass(frozen=True)
class Selector:
    """Matches elements by tag name, by class or by both.

    A single class matches any element that has it. Multiple classes must equal the element's full class list,
    in order, unless ``among_others`` is set, in which case they only need to be a subset of it.
    """

    tag: str | None = None
    classes: str = ""
    among_others: bool = False

    def matches(self, tag: str, classes: list[str]) -> bool:
        required = self.classes.split()
        class_match = (
            classes == required
            if len(required) > 1 and not self.among_others
            else set(required) <= set(classes)
        )
        return class_match and (self.tag is None or self.tag.lower() == tag)


@dataclass(frozen=True)
class Field:
    """A record field, extracted from an attribute (if given) or the text of the element at ``path``.

    Each selector in the path takes the first matching descendant; an empty path selects the record itself. If
    the first selector has no match, the field is absent and yields ''. If a later selector has no match or the
    attribute is missing, the field is malformed and yields null. Text nodes are joined without a separator,
    each stripped of whitespace unless ``strip`` is false.
    """

    path: tuple[Selector, ...] = ()
    attribute: str | None = None
    strip: bool = True


class Tag(NamedTuple):
    """A parsed markup token. ``nesting`` is 1 if it opens an element, -1 if it closes one, and 0 otherwise."""

    nesting: int
    name: str
    selected_by: tuple[int, ...]
    attributes: dict[str, str]


def _parse_tag(markup: str, selectors: Sequence[Selector]) -> Tag:
    match = _TAG.fullmatch(markup)
    name = match[2].lower() if match else ""
    if not match or name in ("script", "style"):
        return Tag(0, name, (), {})
    if match[1]:
        return Tag(-1, name, (), {})
    attributes = {
        key.lower(): unescape("".join(value))
        for key, *value in _ATTRIBUTE.findall(match[3])
    }
    classes = attributes.get("class", "").split()
    selected_by = tuple(
        idx for idx, selector in enumerate(selectors) if selector.matches(name, classes)
    )
    is_empty = name in VOID_TAGS or _ATTRIBUTE.sub("_", match[3]).endswith("/")
    return Tag(0 if is_empty else 1, name, selected_by, attributes)


class _TagCache(dict[str, Tag]):
    """Cache of parsed tags keyed by raw markup, populated lazily and cleared completely when full.

    The total character count is also capped, since a single token can be an entire script or an embedded image.
    """

    def __init__(self, selectors: Sequence[Selector]) -> None:
        self._selectors, self._characters = selectors, 0

    def __missing__(self, markup: str) -> Tag:
        if (
            len(self) >= _MAX_CACHED_TAGS
            or self._characters + len(markup) > _MAX_CACHED_CHARS
        ):
            self.clear()
            self._characters = 0
        self._characters += len(markup)
        tag = self[markup] = _parse_tag(markup, self._selectors)
        return tag


class Document(NamedTuple):
    """A parsed page. Elements are identified by the index of their start tag; ``texts[n]`` precedes tag n."""

    tags: list[Tag]
    texts: list[str]
    ends: list[int]
    selected: list[list[int]]

    def text(self, element: int, strip: bool = True) -> str:
        if self.ends[element] == element + 1:
            node = unescape(self.texts[element + 1])
            return node.strip(WHITE_SPACE) if strip else node
        nodes = map(unescape, self.texts[element + 1 : self.ends[element] + 1])
        return "".join([node.strip(WHITE_SPACE) for node in nodes] if strip else nodes)


class Scanner:
    """Finds the elements that match each selector in a fixed list."""

    def __init__(self, selectors: Sequence[Selector]) -> None:
        self._selectors = selectors
        self._tags = _TagCache(selectors)

    def scan(self, page: str) -> Document:
        tokens = _MARKUP.split(page)
        tags = list(map(self._tags.__getitem__, tokens[1::2]))
        ends = list(range(len(tags)))
        selected: list[list[int]] = [[] for _ in self._selectors]
        open_elements: list[int] = []
        open_names: list[str] = []
        last_unmatched: dict[str, int] = {}
        for tag_idx, (nesting, name, selected_by, _) in enumerate(tags):
            if nesting > 0:
                open_elements.append(tag_idx)
                open_names.append(name)
            elif nesting < 0:
                if not open_names or open_names[-1] != name:
                    # Skip elements already checked for an earlier unmatched end tag with this name.
                    num_unchecked = len(open_elements) - bisect_right(
                        open_elements, last_unmatched.get(name, -1)
                    )
                    if name not in islice(reversed(open_names), num_unchecked):
                        last_unmatched[name] = tag_idx
                        continue
                while True:
                    ends[open_elements.pop()] = tag_idx
                    if open_names.pop() == name:
                        break
            for selector_idx in selected_by:
                selected[selector_idx].append(tag_idx)
        for element in open_elements:
            ends[element] = len(tags)
        return Document(tags, tokens[::2], ends, selected)


class RecordReader:
    """Extracts one tuple of field values per element that matches ``record_selector``, in document order."""

    def __init__(self, record_selector: Selector, fields: Sequence[Field]) -> None:
        selectors = list(
            dict.fromkeys(
                [record_selector, *(step for field in fields for step in field.path)]
            )
        )
        self.scanner = Scanner(selectors)
        self._fields = [
            (
                [selectors.index(step) for step in field.path],
                (field.attribute or "").lower(),
                field.strip,
            )
            for field in fields
        ]

    def __call__(self, page: str) -> list[tuple[str | None, ...]]:
        document = self.scanner.scan(page)
        return [self.values(document, record) for record in document.selected[0]]

    def values(self, document: Document, record: int) -> tuple[str | None, ...]:
        tags, _, ends, selected = document
        values: list[str | None] = []
        for path, attribute, strip in self._fields:
            element = record
            for selector_idx in path:
                matches = selected[selector_idx]
                match_idx = bisect_right(matches, element)
                if match_idx == len(matches) or matches[match_idx] >= ends[element]:
                    values.append("" if element == record else None)
                    break
                element = matches[match_idx]
            else:
                values.append(
                    tags[element].attributes.get(attribute)
                    if attribute
                    else document.text(element, strip)
                )
        return tuple(values)
