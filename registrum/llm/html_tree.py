"""Parse HTML into an element tree, inferring omitted optional tags."""

import re
from bisect import bisect
from collections.abc import Collection
from dataclasses import dataclass, field
from html import unescape
from itertools import pairwise


def _tag_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# Element categories from the HTML standard.
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set(
    "iframe noembed noframes noscript script style textarea title xmp"
)
FORMATTING_TAGS = _tag_set("a b big code em font i nobr s small strike strong tt u")
HEADING_TAGS = _tag_set("h1 h2 h3 h4 h5 h6")
LIST_TAGS = _tag_set("dir menu ol ul")
ROW_GROUP_TAGS = _tag_set("tbody tfoot thead")
CELL_TAGS = _tag_set("td th")
BLOCK_TAGS = (HEADING_TAGS | LIST_TAGS) | _tag_set(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr legend li listing main nav p pre search section summary "
    "table xmp"
)
_TABLE_STRUCTURE_TAGS = ROW_GROUP_TAGS | {"table", "tr"}
_TABLE_PART_TAGS = ROW_GROUP_TAGS | CELL_TAGS | {"caption", "tr"}
_TABLE_PARENTS = {
    "tr": ROW_GROUP_TAGS,
    **dict.fromkeys(CELL_TAGS, _TABLE_STRUCTURE_TAGS),
}
_SCOPE_TAGS = CELL_TAGS | _tag_set("button caption object table template")

# Start tag -> (tags it implicitly closes, scope boundaries that stop the search for them).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, _SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, _SCOPE_TAGS),
    "optgroup": ({"optgroup", "option"}, _SCOPE_TAGS),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, _SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, _SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(HEADING_TAGS, (HEADING_TAGS, _SCOPE_TAGS | BLOCK_TAGS)),
}

# Per the HTML standard, an end tag cannot close a formatting element around this many open blocks.
_MAX_FORMATTING_BLOCKS = 8

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_NUMERIC_CHAR_REF_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True)
class Element:
    tag: str
    attributes: dict[str, str] = field(default_factory=dict)
    children: list["Element | str"] = field(default_factory=list)
    style: dict[str, str] = field(default_factory=dict)


class HtmlTree:
    """A parsed page: its `root` element, `title`, and `style_sheets` as (media, CSS) pairs.

    Accepts any input at any nesting depth. No tag requires searching the stack of open elements.
    """

    def __init__(self, html: str):
        self._body = Element("body")
        self.root = Element("html", children=[self._body])
        self.title: str | None = None
        self.style_sheets: list[tuple[str, str]] = []
        self._open = [self.root, self._body]
        # Stack depths of the open elements by tag, and of the open block elements.
        self._depths: dict[str, list[int]] = {}
        self._block_depths: list[int] = []
        # Attributes, by tag, of implicitly closed formatting elements that must be reopened.
        self._interrupted: dict[str, dict[str, str]] = {}

        html = html.removeprefix("\ufeff").replace("\r\n", "\n").replace("\0", "")
        offset = 0
        while markup := _MARKUP_PATTERN.search(html, offset):
            self._add_text(html[offset : markup.start()])
            offset = markup.end()
            if not (tag := (markup["tag"] or "").lower()):
                continue
            if markup["end"]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not self._closes_itself(tag, markup["rest"]):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, offset)
                self._add_raw(tag, markup["rest"], html[offset : end_match.start()])
                offset = end_match.end()
            else:
                self._start(tag, markup["rest"])
        self._add_text(html[offset:])

    def _add_text(self, text: str) -> None:
        if text:
            if not text.isspace():
                self._resume_formatting()
            self._open[-1].children.append(_decode_char_refs(text))

    def _add_raw(self, tag: str, raw_attributes: str, text: str) -> None:
        if tag == "style":
            if "template" not in self._depths:
                self.style_sheets.append(
                    (_parse_attributes(raw_attributes).get("media", ""), text)
                )
        elif tag == "title" and self.title is None and "svg" not in self._depths:
            self.title = " ".join(_decode_char_refs(text).split())
        elif tag in ("textarea", "xmp"):
            content = text if tag == "xmp" else _decode_char_refs(text)
            self._open[-1].children.append(
                Element(tag, _parse_attributes(raw_attributes), [content])
            )

    def _start(self, tag: str, raw_attributes: str) -> None:
        # No head element is needed: its content is already invisible, and anything else closes it.
        if tag in ("head", "colgroup"):
            return
        if tag in ("html", "body"):
            element = self.root if tag == "html" else self._body
            element.attributes = _parse_attributes(raw_attributes) | element.attributes
            return
        if tag == "a":
            self._end_formatting(tag)
        if tag in _TABLE_PART_TAGS:
            if "table" not in self._depths:
                return
            self._reach_table_parent(tag)
        elif tag in BLOCK_TAGS:
            self._close({"p"}, _SCOPE_TAGS)
            if tag == "table" and self._open[-1].tag in _TABLE_STRUCTURE_TAGS:
                self._close({"table"}, ())
        else:
            self._resume_formatting()
        if tag in _IMPLIED_END_TAGS:
            self._close(*_IMPLIED_END_TAGS[tag])
        self._push(Element(tag, _parse_attributes(raw_attributes)))
        if tag in VOID_TAGS or self._closes_itself(tag, raw_attributes):
            self._pop()

    def _closes_itself(self, tag: str, raw_attributes: str) -> bool:
        """Return whether a tag is self-closing. A trailing slash only counts in SVG and MathML."""
        return raw_attributes.endswith("/") and any(
            tag == t or t in self._depths for t in ("svg", "math")
        )

    def _reach_table_parent(self, tag: str) -> None:
        """Close the cell, row or row group preceding `tag`, and insert any missing parents."""
        parent_tags = {"table", "template", *_TABLE_PARENTS.get(tag, ())}
        while self._open[-1].tag not in parent_tags:
            self._pop()
        self._interrupted.clear()
        if tag in _TABLE_PARENTS and self._open[-1].tag == "table":
            self._push(Element("tbody"))
        if tag in CELL_TAGS and self._open[-1].tag != "tr":
            self._push(Element("tr"))

    def _end(self, tag: str) -> None:
        if tag == "br":
            self._start(tag, "")
        elif tag == "p":
            if not self._close({tag}, _SCOPE_TAGS):
                self._open[-1].children.append(Element(tag))
        elif tag in ("table", "template"):
            self._close({tag}, ())
        elif tag in _TABLE_PART_TAGS:
            self._close({tag}, {"table"})
        elif tag in FORMATTING_TAGS:
            self._end_formatting(tag)
        else:
            scope_tags = _SCOPE_TAGS | LIST_TAGS if tag == "li" else _SCOPE_TAGS
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, scope_tags)

    def _end_formatting(self, tag: str) -> None:
        """Close a formatting element. Open blocks inside it are reparented and stay open."""
        if self._interrupted.pop(tag, None) is not None or not (
            depth := self._find({tag}, _SCOPE_TAGS)
        ):
            return
        num_inner_blocks = len(self._block_depths) - bisect(self._block_depths, depth)
        if num_inner_blocks >= _MAX_FORMATTING_BLOCKS:
            return
        attributes = self._open[depth].attributes
        open_pairs = pairwise(self._open[depth:])
        blocks = [
            parent.children.pop()
            for parent, child in open_pairs
            if child.tag in BLOCK_TAGS
        ]
        self._unwind(depth)
        for block in blocks:
            block.children = [Element(tag, attributes, block.children)]
            self._push(block)

    def _resume_formatting(self) -> None:
        while self._interrupted:
            self._push(Element(*self._interrupted.popitem()))

    def _close(self, tags: Collection[str], scope_tags: Collection[str]) -> bool:
        """Close the innermost open element matching `tags` and its descendants, if in scope."""
        if depth := self._find(tags, scope_tags):
            self._unwind(depth)
        return bool(depth)

    def _find(self, tags: Collection[str], scope_tags: Collection[str]) -> int | None:
        depth = self._innermost(tags)
        return depth if depth and depth >= self._innermost(scope_tags) else None

    def _innermost(self, tags: Collection[str]) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if tag in self._depths], default=0
        )

    def _unwind(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open[-1]
            self._pop()
            if element.tag in _SCOPE_TAGS:
                self._interrupted.clear()
            elif element.tag in FORMATTING_TAGS and len(self._open) > depth:
                self._interrupted[element.tag] = element.attributes

    def _push(self, element: Element) -> None:
        self._depths.setdefault(element.tag, []).append(len(self._open))
        if element.tag in BLOCK_TAGS:
            self._block_depths.append(len(self._open))
        self._open[-1].children.append(element)
        self._open.append(element)

    def _pop(self) -> None:
        tag = self._open.pop().tag
        self._depths[tag].pop()
        if not self._depths[tag]:
            del self._depths[tag]
        if tag in BLOCK_TAGS:
            self._block_depths.pop()


def _decode_char_refs(text: str) -> str:
    """Decode character references.

    Overlong numeric references are truncated first, so they decode as invalid instead of raising.
    """
    return (
        unescape(_NUMERIC_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text
    )


def _parse_attributes(raw_attributes: str) -> dict[str, str]:
    """Parse the attributes of a start tag, keeping the first value for duplicate names."""
    matches = reversed(_ATTRIBUTE_PATTERN.findall(raw_attributes))
    return {name.lower(): _decode_char_refs("".join(value)) for name, *value in matches}
