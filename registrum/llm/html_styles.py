"""Resolve a page's own CSS cascade for `display`, `visibility` and `white-space`.

Supports tag, class, id and attribute selectors, `:not()` of any one of these, and all four
combinators. Rules with other pseudo-classes depend on the user and are ignored. Media queries are
evaluated for a desktop viewport, and unlayered rules take precedence over layered ones.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

from registrum.llm.html_tree import Element, HtmlTree

_DECLARATION_PATTERN = re.compile(
    r"(?:^|;)\s*(display|visibility|white-space)\s*:\s*([\w-]+)[^;!]*(!\s*important)?"
)
_SIMPLE_SELECTOR_PATTERN = re.compile(
    r"""(?P<combinator>\s*[>+~]\s*|\s+)? (?P<negated>:not\()?
        (?: (?P<key>\*|[.\#]?[\w-]+)
          | \[(?P<name>[\w-]+) (?:(?P<operator>[~^$*]?=) (?P<value>"[^"]*"|'[^']*'|[\w-]+))? \] )
        (?(negated)\))""",
    re.VERBOSE,
)
_ATTRIBUTE_OPERATORS = {
    "=": str.__eq__,
    "^=": str.startswith,
    "$=": str.endswith,
    "*=": str.__contains__,
    "~=": lambda actual, expected: expected in actual.split(),
}
# Priority is (inline, unlayered, ids, classes and attributes, tags, source order).
_INLINE_PRIORITY = (1, 1, 0, 0, 0, 0)

# Viewport used to evaluate media queries, and the pixel size of each length unit.
VIEWPORT = {"width": 1280, "height": 800}
_PIXELS_PER_UNIT = {"px": 1, "em": 16, "rem": 16, None: 1}
_MEDIA_SIZE_PATTERN = re.compile(
    r"\( ?(min|max)-(?:device-)?(width|height) ?: ?([0-9]{1,9}(?:\.[0-9]+)?)(px|r?em)? ?\)"
)

StyleSheets = Sequence[tuple[str, str]]


@dataclass(eq=False, slots=True)
class _Step:
    """A compound selector and the combinator that links it to the previous step."""

    before: "_Step | None"
    combinator: str
    tests: list[re.Match]
    declarations: dict[str, tuple] = field(default_factory=dict)


def apply_styles(tree: HtmlTree) -> None:
    """Set each element's `style`, resolving conflicts by importance, specificity and order."""
    steps = _index_selector_steps(tree.style_sheets)

    # Record the steps each element matches in a single traversal to avoid backtracking.
    stack = [([tree.root], set(), set())]
    while stack:
        nodes, ancestor_steps, parent_steps = stack.pop()
        steps_by_combinator = {
            " ": ancestor_steps,
            ">": parent_steps,
            "+": set(),
            "~": set(),
        }
        for element in nodes:
            if isinstance(element, str):
                continue
            keys = _keys(element) if steps else set()
            matched = {
                step
                for key in keys
                for step in steps.get(key, ())
                if (
                    step.before is None
                    or step.before in steps_by_combinator[step.combinator]
                )
                and all(
                    _matches_simple_selector(simple, element, keys)
                    for simple in step.tests
                )
            }
            declarations = [
                entry for step in matched for entry in step.declarations.values()
            ]
            if "style" in element.attributes:
                declarations += _parse_declarations(
                    element.attributes["style"], _INLINE_PRIORITY
                )
            element.style = {name: value for *_, name, value in sorted(declarations)}
            path_steps = (
                ancestor_steps
                if matched <= ancestor_steps
                else ancestor_steps | matched
            )
            stack.append((element.children, path_steps, matched))
            steps_by_combinator["+"] = matched
            steps_by_combinator["~"] |= matched


def _index_selector_steps(sheets: StyleSheets) -> dict[str, list[_Step]]:
    """Index every selector step by a tag, class or id that a matching element must have."""
    steps_by_key, cache = defaultdict(list), {}
    for source_order, (selector, block, unlayered) in enumerate(
        _iter_css_rules(sheets)
    ):
        step, compounds = None, _parse_compound_selectors(selector)
        for compound in compounds:
            cache_key = step, tuple(simple[0] for simple in compound)
            if cache_key not in cache:
                cache[cache_key] = _Step(
                    step, (compound[0]["combinator"] or "").strip() or " ", compound
                )
                keys = [
                    _key(simple)
                    for simple in compound
                    if simple["key"] and not simple["negated"]
                ]
                steps_by_key[keys[-1] if keys else "*"].append(cache[cache_key])
            step = cache[cache_key]
        if step:
            kinds = [
                (simple["key"] or ".")[0]
                for compound in compounds
                for simple in compound
            ]
            specificity = (
                kinds.count("#"),
                kinds.count("."),
                sum(map(str.isalpha, kinds)),
            )
            priority = (0, unlayered, *specificity, source_order)
            entries = sorted(
                [*step.declarations.values(), *_parse_declarations(block, priority)]
            )
            step.declarations = {entry[-2]: entry for entry in entries}
    return steps_by_key


def _iter_css_rules(sheets: StyleSheets) -> Iterator[tuple[str, str, bool]]:
    """Yield (selector, block, unlayered) for applicable rules that set a supported property."""
    for media, sheet in sheets:
        # Stack of open blocks as (selectors, applies, unlayered).
        blocks = [("", _matches_media_query(media), True)]
        tokens = re.split(
            r"([{}])", re.sub(r"(?s)/\*.*?(?:\*/|\Z)|<!--|-->", "", sheet)
        )
        for text, brace in zip(tokens[::2], tokens[1::2]):
            selectors, applies, unlayered = blocks[-1]
            if brace == "{":
                prelude = text.rpartition(";")[2].strip()
                name, condition = re.match(
                    r"(?s)(@[\w-]*)?\s*(.*)", prelude.lower()
                ).groups()
                is_active = (
                    applies and not selectors and _at_rule_applies(name, condition)
                )
                blocks.append(
                    ("" if name else prelude, is_active, unlayered and name != "@layer")
                )
            elif len(blocks) > 1:
                blocks.pop()
                if applies and _DECLARATION_PATTERN.search(text.lower()):
                    for selector in re.findall(
                        r"(?:\([^()]*\)|\[[^][]*\]|[^,])+", selectors
                    ):
                        yield " ".join(selector.split()), text, unlayered


def _at_rule_applies(at_rule: str | None, condition: str) -> bool:
    if at_rule == "@media":
        return _matches_media_query(condition)
    if at_rule == "@supports":
        return not condition.startswith("not")
    return at_rule in (None, "@layer")


def _matches_media_query(media: str) -> bool:
    """Return whether any query in the list matches. Terms other than type or size are false."""

    def matches_term(term: str) -> bool:
        if not (match := _MEDIA_SIZE_PATTERN.fullmatch(term)):
            return term in ("", "all", "screen")
        bound = float(match[3]) * _PIXELS_PER_UNIT[match[4]]
        actual = VIEWPORT[match[2]]
        return actual >= bound if match[1] == "min" else actual <= bound

    for query in map(str.strip, " ".join(media.lower().split()).split(",")):
        terms = query.removeprefix("only ").removeprefix("not ").split(" and ")
        if all(map(matches_term, terms)) != query.startswith("not "):
            return True
    return False


def _parse_compound_selectors(selector: str) -> list[list[re.Match]]:
    """Split a selector into compound selectors, or return an empty list if it is unsupported."""
    compounds, position = [], 0
    while simple := _SIMPLE_SELECTOR_PATTERN.match(selector, position):
        if simple["combinator"] or not compounds:
            compounds.append([])
        compounds[-1].append(simple)
        position = simple.end()
    return compounds if position == len(selector) else []


def _parse_declarations(block: str, priority: tuple) -> list[tuple]:
    """Parse a block into tuples that end in (property, value) and sort by ascending precedence."""
    parsed = enumerate(_DECLARATION_PATTERN.findall(block.lower()))
    return [
        (bool(important), priority, i, name, value)
        for i, (name, value, important) in parsed
    ]


def _key(simple: re.Match) -> str:
    return simple["key"] if simple["key"][0] in ".#" else simple["key"].lower()


def _keys(element: Element) -> set[str]:
    classes = (f".{name}" for name in element.attributes.get("class", "").split())
    return {"*", element.tag, f"#{element.attributes.get('id', '')}", *classes}


def _matches_simple_selector(
    simple: re.Match, element: Element, keys: set[str]
) -> bool:
    if simple["key"]:
        matches = _key(simple) in keys
    else:
        actual = element.attributes.get(simple["name"].lower())
        compare = _ATTRIBUTE_OPERATORS.get(simple["operator"])
        matches = actual is not None and (
            not compare or compare(actual, simple["value"].strip("\"'"))
        )
    return matches != bool(simple["negated"])
