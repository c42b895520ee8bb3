"""Extract elements, attributes and text from HTML pages. Each page is sent to Python once, in an Arrow batch.

Parsing tolerates any tag case, quote style, attribute order and table nesting depth, as well as omitted end tags.
Character references are decoded as in HTML5. The patterns use possessive quantifiers to avoid backtracking on long
pages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from balancete.operators.relational import with_column_evaluated_once
from balancete.session import set_defaults
from balancete.shipping import ship_package

# Limit memory use: each batch is copied several times, and cells as Python objects are far larger than the page text.
_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "5m"}
SLICE_CHARACTERS = 256 << 10

_FLAGS = re.ASCII | re.IGNORECASE | re.DOTALL
_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+>"""

_ANY_TAG = re.compile(rf"</?[a-z]{_TAG_REST}|<[!?][^>]*+>", _FLAGS)
_ATTRIBUTE = re.compile(
    r"""([^\s/>=]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|[^\s>]*+))?""", _FLAGS
)
_SCRIPT_OR_STYLE = rf"(script|style){_NAME_END}{_TAG_REST}(.*?)(?:</\1\s*>|\Z)"
_COMMENT_SCRIPT_OR_STYLE = re.compile(
    rf"<(?:!--.*?(?:-->|\Z)|{_SCRIPT_OR_STYLE})", _FLAGS
)
_MENU_TAG = re.compile(
    rf"<(/?(?:select|optgroup|option)){_NAME_END}({_TAG_REST})", _FLAGS
)
_TABLE_TAG = re.compile(
    rf"<(/?t(?:d|r|h|head|body|foot|able)){_NAME_END}{_TAG_REST}", _FLAGS
)
_LONG_NUMERIC_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_CHAR_REF = re.compile(r"&(?:#x?[0-9a-f]+;?|([a-z0-9]+[;=]?))", _FLAGS)


@dataclass
class TableSection:
    """The cell markup of a ``thead``, ``tbody`` or ``tfoot``, or of consecutive table rows outside those elements."""

    tag: str
    headings: list[str] = field(default_factory=list)
    rows: list[list[str]] = field(default_factory=list)


def with_extracted_column(
    pages: DataFrame, name: str, data_type: str, extract: Callable[[str], object]
) -> DataFrame:
    """Add a column by applying ``extract`` to each page's ``content``. Null content produces null."""
    set_defaults(pages.sparkSession, _BATCH_SETTINGS)
    ship_package(pages.sparkSession)
    spark_type = DataType.fromDDL(data_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def extract_batch(contents: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(
            [
                pa.array(chunk, arrow_type)
                for chunk in _extract_in_chunks(contents, extract)
            ]
        )

    return with_column_evaluated_once(pages, name, extract_batch("content"))


def _extract_in_chunks(
    contents: pa.Array, extract: Callable[[str], object]
) -> Iterator[list]:
    """Apply ``extract`` to each page, yielding one list of results per roughly ``SLICE_CHARACTERS`` of input."""
    chunk, char_count = [], 0
    for page in (content.as_py() for content in contents):
        chunk.append(None if page is None else extract(page))
        char_count += len(page or "")
        if char_count >= SLICE_CHARACTERS:
            yield chunk
            chunk, char_count = [], 0
    yield chunk


def clean_markup(page: str) -> str:
    """Remove comments, scripts and styles from a page. Functions that take ``markup`` expect this cleaned form."""
    return _COMMENT_SCRIPT_OR_STYLE.sub("", page)


def extract_last_script(page: str) -> str:
    """Return the code of the last script that is not commented out, or an empty string if there is none."""
    return next(
        (
            code
            for tag, code in reversed(_COMMENT_SCRIPT_OR_STYLE.findall(page))
            if tag.lower() == "script"
        ),
        "",
    )


def text(markup: str) -> str:
    """Return the text content of the markup, with tags stripped and character references decoded."""
    if "<" in markup:
        return "".join(map(_unescape_html, _ANY_TAG.split(markup)))
    return _unescape_html(markup) if "&" in markup else markup


def find_element(
    markup: str, tag: str, attribute: str, value: str
) -> tuple[dict[str, str | None], str]:
    """Return the first matching element's attributes and all markup after its start tag; both empty if not found."""
    for start_tag in re.finditer(rf"<{tag}{_NAME_END}({_TAG_REST})", markup, _FLAGS):
        if (attributes := _parse_attributes(start_tag[1])).get(attribute) == value:
            return attributes, markup[start_tag.end() :]
    return {}, ""


def options(markup: str, select_id: str) -> list[tuple[str, str]]:
    """Return ``(text, value)`` for each option that has a value in the first ``select`` with the given id."""
    parts = _MENU_TAG.split(find_element(markup, "select", "id", select_id)[1])
    results = []
    for tag, raw_attributes, content in zip(
        map(str.lower, parts[1::3]), parts[2::3], parts[3::3]
    ):
        if tag.endswith("select"):
            break
        if (
            tag == "option"
            and (value := _parse_attributes(raw_attributes).get("value")) is not None
        ):
            results.append((text(content), value))
    return results


def parse_table_sections(markup: str, table_id: str) -> list[TableSection]:
    """Parse the first table with the given id into sections. Nested tables are flattened into their parent cell."""
    parts = _TABLE_TAG.split(find_element(markup, "table", "id", table_id)[1])
    sections, depth = [TableSection("")], 0
    # ``row`` is the open row and ``cells[-1]`` the open cell. ``row`` or ``cells`` is None when none is open.
    row = cells = None
    for tag, content in zip(map(str.lower, parts[1::2]), parts[2::2]):
        if depth or tag in ("table", "/table"):
            depth += (tag == "table") - (tag == "/table")
            if depth < 0:
                break
            if cells:
                cells[-1] += content
        elif tag in ("td", "th"):
            cells = row if tag == "td" else sections[-1].headings
            if cells is not None:
                cells.append(content)
        elif tag in ("/td", "/th"):
            cells = None
        else:
            row = cells = None
            if tag == "tr":
                sections[-1].rows.append(row := [])
            elif tag != "/tr":
                sections.append(TableSection(tag))
    return sections


def _parse_attributes(raw_attributes: str) -> dict[str, str | None]:
    """Map lowercase attribute names to decoded values, keeping the first occurrence of a duplicate name."""
    attributes = {}
    for name, value in (
        match.groups() for match in _ATTRIBUTE.finditer(raw_attributes)
    ):
        unquoted = value[1:-1] if value and value[0] in "\"'" else value
        attributes.setdefault(
            name.lower(),
            unquoted and _CHAR_REF.sub(_unescape_attribute_char_ref, unquoted),
        )
    return attributes


def _unescape_html(encoded: str) -> str:
    """Decode character references, truncating long decimal references to eight significant digits.

    Python refuses to parse integers with thousands of digits, and eight are enough to keep a code point out of range.
    """
    return unescape(
        _LONG_NUMERIC_CHAR_REF.sub(r"&#\1", encoded) if "&#" in encoded else encoded
    )


def _unescape_attribute_char_ref(reference: re.Match) -> str:
    """Decode a character reference in an attribute. Names must match in full, so ``?a=1&copy=2`` is preserved."""
    return (
        html5.get(reference[1], reference[0])
        if reference[1]
        else _unescape_html(reference[0])
    )
