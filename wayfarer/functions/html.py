"""HTML text extraction with regular expressions, one page per row.

Pages are not parsed into trees: every step is a built-in string or array
expression evaluated inside the row that holds the page, so extracting
tables needs no shuffle. Script, style and comment blocks are removed first
because they can hold tag-like text; character references are decoded last
and once, so that ``&amp;lt;`` becomes ``&lt;``.
"""

from __future__ import annotations

from collections.abc import Sequence
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from wayfarer.functions.columns import col_

HIDDEN_BLOCKS = r"(?is)<script\b.*?</script\s*>|<style\b.*?</style\s*>|<!--.*?-->"

# Characters by reference, as "name" or "#number", for str_to_map: the named
# references of HTML, and the numbers 128 to 159, which mean Windows-1252.
REFERENCES = {name[:-1]: chars for name, chars in html5.items() if name.endswith(";") and not chars.isspace()} | {
    f"#{n}": bytes([n]).decode("cp1252") for n in range(128, 160) if n not in (129, 141, 143, 144, 157)}
WHITE_SPACE = {name[:-1]: chars for name, chars in html5.items() if name.endswith(";") and chars.isspace()}
REFERENCE_LIST = "\n".join(f"{name}\t{chars}" for name, chars in REFERENCES.items())


def visible(html: str | Column) -> Column:
    """The page without script, style and comment blocks."""
    return F.regexp_replace(col_(html), HIDDEN_BLOCKS, "")


def referenced(name: Column) -> Column:
    """The characters that ``&name;`` stands for; NULL when it is no reference."""
    digits = F.regexp_extract(name, r"^#0*([0-9]{1,9})$", 1)
    hexes = F.regexp_extract(name, r"^#[xX]0*([0-9a-fA-F]{1,7})$", 1)
    number = F.when(digits != "", digits.cast("int")).when(hexes != "", F.conv(hexes, 16, 10).cast("int"))
    known = F.coalesce(F.concat(F.lit("#"), number.cast("string")), name)
    spaces = F.create_map(*[F.lit(x) for pair in WHITE_SPACE.items() for x in pair])
    listed = F.str_to_map(F.lit(REFERENCE_LIST), F.lit("\n"), F.lit("\t"))
    written = F.decode(F.unhex(F.lpad(F.hex(number), 8, "0")), "UTF-32")
    impossible = (number == 0) | (number > 0x10FFFF) | number.between(0xD800, 0xDFFF)
    return F.coalesce(F.try_element_at(listed, known), F.try_element_at(spaces, known), F.when(impossible, F.lit("\ufffd")).otherwise(written))


def decode_entities(text: str | Column) -> Column:
    """Character references such as ``&eacute;``, ``&#8217;`` and ``&#x2019;`` replaced, each once.

    What is no reference stays as it is.
    """
    def decoded(part: Column) -> Column:
        name = F.regexp_extract(part, r"^(#?[0-9A-Za-z]{1,32});", 1)
        return F.coalesce(F.when(name != "", F.concat(referenced(name), F.substr(part, F.length(name) + 2))), F.concat(F.lit("&"), part))

    text = col_(text)
    parts = F.split(text, "&")
    return F.when(F.contains(text, F.lit("&")), F.concat(parts[0], F.array_join(F.transform(
        F.slice(parts, 2, F.size(parts)), decoded), ""))).otherwise(text)


def strip_tags(text: str | Column) -> Column:
    return F.regexp_replace(col_(text), r"(?s)<[^>]*>", "")


def cell_text(fragment: str | Column) -> Column:
    """Tags removed, entities decoded, surrounding white space trimmed."""
    return F.regexp_replace(decode_entities(strip_tags(fragment)), r"^[\s ]+|[\s ]+$", "")


def elements(html: str | Column, tag: str) -> Column:
    """Inner HTML of every ``<tag>...</tag>`` in document order."""
    return F.regexp_extract_all(col_(html), F.lit(rf"(?is)<{tag}\b[^>]*>(.*?)</{tag}\s*>"), 1)


def table_rows(table: str | Column) -> Column:
    """Inner HTML of each ``<tr>``; a row ends at its ``</tr>``, the next
    ``<tr>`` or the end of the table, so unclosed rows are still found."""
    return F.regexp_extract_all(col_(table), F.lit(r"(?is)<tr\b[^>]*>(.*?)(?=</tr|<tr\b|</table|$)"), 1)


def row_cells(row: str | Column, tag: str = "td") -> Column:
    """Cleaned text of each ``<td>`` (or ``<th>``) of a row, in order."""
    raw = F.regexp_extract_all(col_(row), F.lit(rf"(?is)<{tag}\b[^>]*>(.*?)(?=</{tag}|<t[dh]\b|</tr|$)"), 1)
    return F.transform(raw, cell_text)


def header_names(table: str | Column) -> Column:
    return row_cells(table, "th")


def header_places(names: Column, wanted: Sequence[str]) -> Column:
    """Struct with the 0-based place of each ``wanted`` header, NULL where it
    is absent; when names repeat, the later one wins."""
    def place(name: str) -> Column:
        last = F.size(names) - F.array_position(F.reverse(names), F.lit(name))
        return F.when(F.array_contains(names, F.lit(name)), last.cast("int"))
    return F.struct(*[place(name).alias(name) for name in wanted])


def named_cell(places: Column, cells: Column, name: str) -> Column:
    """Cell under header ``name``, which ``header_places`` has looked up."""
    return F.get(cells, places[name])


def hrefs(html: str | Column) -> Column:
    """``href`` values of ``<a>`` tags in document order, quotes removed and
    entities decoded."""
    raw = F.regexp_extract_all(
        col_(html), F.lit(r"""(?is)<a\b[^>]*?\bhref\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)"""), 1)
    return F.transform(raw, lambda h: decode_entities(F.regexp_replace(h, r"""^["']|["']$""", "")))
