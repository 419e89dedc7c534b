"""HTML parsing and element extraction. Pages are always parsed in full, in linear time."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from html import unescape
from typing import Any
from xml.etree.ElementTree import Element, TreeBuilder

import pyarrow as pa

# HTML void elements, which cannot have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Maps a start tag to the open elements it implicitly closes within the same table when their end tags are omitted.
IMPLIED_END_TAGS = {"td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}

# Matches a comment, script/style block, tag or declaration. As in a browser, an unterminated one consumes the
# rest of the page.
MARKUP_PATTERN = re.compile(
    r"""
    (?: <!(?=--) .*? (?:--!?(?=>)|\Z)
      | <(?P<code>script|style) (?=[\s>]) (?![^>]*/>) .*? (?:</(?P=code)\s*(?=>)|\Z)
      | <(?P<end>/?) (?P<tag>[a-z][^\s/>]*+) (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)
      | <[!?/] [^>]*+
    ) (?P<closed>>?)
    """,
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++) (?:\s*+=\s*+ (?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""", re.VERBOSE
)
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")


class _HtmlTreeBuilder:
    """Incremental tree builder that tracks the depths of open tags to match end tags without scanning the stack."""

    def __init__(self) -> None:
        self.tree = TreeBuilder()
        self.open = []
        self.depths = defaultdict(list)

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in IMPLIED_END_TAGS:
            self.end(*IMPLIED_END_TAGS[tag])
        self.tree.start(tag, attributes)
        self.depths[tag].append(len(self.open))
        self.open.append(tag)

    def end(self, *tags: str) -> None:
        """Close the innermost open element for each of the tags, within the scope of the current table."""
        table_depths = self.depths["table"]
        for depths in map(self.depths.get, tags):
            if depths and (not table_depths or depths[-1] >= table_depths[-1]):
                self.end_from(depths[-1])

    def end_from(self, depth: int) -> None:
        while len(self.open) > depth:
            self.depths[self.open[-1]].pop()
            self.tree.end(self.open.pop())


def parse_html(html: str) -> tuple[Element, bool]:
    """Parse HTML and return the root element and whether the input is truncated inside a tag, comment or script."""
    builder = _HtmlTreeBuilder()
    position = 0
    is_terminated = True
    builder.start("", {})
    for match in MARKUP_PATTERN.finditer(html):
        if position < match.start():
            builder.tree.data(_decode_entities(html[position : match.start()]))
        position, (_, is_end_tag, tag, attributes, is_terminated) = (
            match.end(),
            match.groups(),
        )
        if tag and is_end_tag:
            builder.end(tag.lower())
        elif tag and is_terminated:
            builder.start(
                tag.lower(), _parse_attributes(attributes) if attributes else {}
            )
            if (
                builder.open[-1] in VOID_TAGS
                or attributes == "/"
                or attributes.endswith((" /", '"/', "'/"))
            ):
                builder.end(builder.open[-1])
    builder.tree.data(_decode_entities(html[position:]))
    builder.end_from(0)
    return builder.tree.close(), not is_terminated


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse a tag's attributes, adding a ``class.<token>`` key per CSS class so XPath can match a single class."""
    attributes = {
        name.lower(): _decode_entities("".join(value))
        for name, *value in reversed(ATTRIBUTE_PATTERN.findall(text))
    }
    return attributes | {
        f"class.{token}": "" for token in attributes.get("class", "").split()
    }


def _decode_entities(text: str) -> str:
    return (
        unescape(OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )


def read_pages(
    batches: Iterable[pa.RecordBatch],
    reader: Callable[[Element], Any],
    found_type: pa.DataType,
) -> Iterator[pa.RecordBatch]:
    """Parse each page, replacing ``html`` with ``found`` (the reader's output) and ``fault`` (an error code or null)."""
    for batch in batches:
        results, errors = [], []
        for html in batch["html"]:
            page, is_truncated = parse_html(html.as_py() or "")
            results.append(reader(page))
            errors.append(
                "breaks_off" if is_truncated else None if html.is_valid else "no_html"
            )
        output_batch = batch.drop_columns("html").append_column(
            "found", pa.array(results, found_type)
        )
        yield output_batch.append_column("fault", pa.array(errors, pa.string()))


def _extract_text(element: Element | None) -> str | None:
    return None if element is None else "".join(element.itertext()).strip()


def first_texts(page: Element, paths: dict[str, str]) -> dict[str, str | None]:
    """Return the trimmed text of the first element matching each named XPath."""
    return {name: _extract_text(page.find(path)) for name, path in paths.items()}


def attribute_values(page: Element, path: str, attribute: str) -> list[str | None]:
    """Return the given attribute of every element matching an XPath, in document order."""
    return [element.get(attribute) for element in page.iterfind(path)]


def tables(page: Element) -> list[dict]:
    """Extract all tables in document order, each with its CSS classes and rows, excluding rows of nested tables."""
    parsed_tables = []
    for table in page.iter("table"):
        rows = [
            [
                {"tag": cell.tag, "text": _extract_text(cell)}
                for cell in _find_outermost_elements(row, ("td", "th"))
            ]
            for row in _find_outermost_elements(table, ("tr",))
        ]
        parsed_tables.append({"classes": table.get("class", "").split(), "rows": rows})
    return parsed_tables


def _find_outermost_elements(parent: Element, tags: tuple[str, ...]):
    """Yield the outermost descendants of ``parent`` that match one of the tags, skipping nested tables."""
    stack = list(reversed(parent))
    while stack:
        element = stack.pop()
        if element.tag in tags:
            yield element
        elif element.tag != "table":
            stack.extend(reversed(element))
