"""Parse rows of the flat HTML tables that trading terminals export.

Nested tables and ``rowspan`` are not supported. The patterns use possessive quantifiers, which Java
matches without recursion, so a long row cannot overflow the stack.
"""

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from deskwatch.functions.cell_runs import MAX_ROW_WIDTH, build_cell_runs, let
from deskwatch.functions.text import null_if_empty

_ATTRIBUTES_PATTERN = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_COMMENT_PATTERN = r"(?s)<!(?=--).*?(?:-->|\z)"
_ROW_PATTERN = rf"(?i)<tr\b{_ATTRIBUTES_PATTERN}>((?:[^<]++|<(?!/?tr\b))*+)"
_CELL_PATTERN = rf"(?i)<t[dh]\b({_ATTRIBUTES_PATTERN})>((?:[^<]++|<(?!/?t[dh]\b))*+)"
_INNER_TAG_PATTERN = rf"</?[a-zA-Z]{_ATTRIBUTES_PATTERN}>"
_COLSPAN_PATTERN = r"""(?i)colspan(?<![\w-]colspan)\s*=\s*["']?\s*"""

_WHITESPACE_PATTERN = r"[\s\p{Z}\x85]"
_TRIM_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)
_NUMERIC_PATTERN = r"\A[\d+\-.,]+\z"
_NEEDS_CLEANING_PATTERN = rf"[<&,]|\A{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}\z"

_ENTITY_PATTERN = r"\A&(#?\w+);"
# Spark map lookups are linear scans, so put the common HTML 4 entity names first.
_ENTITY_NAMES = dict.fromkeys(
    [*name2codepoint, *(name[:-1] for name in html5 if name[-1] == ";")]
)
_NAMED_ENTITIES = "\x1e".join(
    f"{name}\x1f{html5[f'{name};']}" for name in _ENTITY_NAMES
)


def _code_point_to_char(code_point: Column) -> Column:
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    return F.when(
        is_valid, F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
    )


def _parse_code_point(entity: Column) -> Column:
    hexadecimal = F.conv(F.substring(entity, 3, 7), 16, 10).cast("int")
    decimal = F.substr(entity, F.lit(2)).try_cast("int")
    return F.when(entity.rlike(r"\A#[xX]\p{XDigit}{1,7}\z"), hexadecimal).otherwise(
        decimal
    )


def _resolve_entity(entity: Column) -> Column:
    entity_map = F.str_to_map(F.lit(_NAMED_ENTITIES), F.lit("\x1e"), F.lit("\x1f"))
    numeric_ref_char = let(_parse_code_point(entity), _code_point_to_char)
    return F.when(entity.startswith("#"), numeric_ref_char).otherwise(
        F.try_element_at(entity_map, entity)
    )


def _decode_leading_entity(piece: Column) -> Column:
    character = let(F.regexp_extract(piece, _ENTITY_PATTERN, 1), _resolve_entity)
    return F.coalesce(
        F.concat(character, F.regexp_replace(piece, _ENTITY_PATTERN, "")), piece
    )


def _decode_entities(text: Column) -> Column:
    pieces = F.transform(F.split(text, "(?=&)"), _decode_leading_entity)
    return F.when(text.contains("&"), F.array_join(pieces, "")).otherwise(text)


def _strip_thousands_separators(text: Column) -> Column:
    return F.when(text.rlike(_NUMERIC_PATTERN), F.replace(text, F.lit(","))).otherwise(
        text
    )


def _clean_cell_text(markup: Column) -> Column:
    decoded = let(F.regexp_replace(markup, _INNER_TAG_PATTERN, ""), _decode_entities)
    cleaned = let(
        F.regexp_replace(decoded, _TRIM_PATTERN, ""), _strip_thousands_separators
    )
    return F.when(markup.rlike(_NEEDS_CLEANING_PATTERN), cleaned).otherwise(markup)


def _span(attributes: Column) -> Column:
    digits = F.concat(
        F.lit("0"), F.regexp_extract(attributes, rf"{_COLSPAN_PATTERN}(\d+)", 1)
    )
    colspan = F.greatest(
        F.coalesce(digits.try_cast("long"), F.lit(MAX_ROW_WIDTH)), F.lit(1)
    )
    return F.when(attributes == "", 1).otherwise(colspan)


def _parse_cells(row: Column) -> Column:
    attributes, markup = (
        F.regexp_extract_all(row, F.lit(_CELL_PATTERN), group) for group in (1, 2)
    )
    texts = F.transform(F.transform(markup, _clean_cell_text), null_if_empty)
    return build_cell_runs(
        texts, F.when(row.rlike(_COLSPAN_PATTERN), F.transform(attributes, _span))
    )


def parse_row_runs(record: Column) -> Column:
    """Parse the first table row of an HTML fragment into a ``build_cell_runs`` struct.

    Each cell spans ``colspan`` columns. Inner tags are stripped, entities are decoded, whitespace
    is trimmed and thousands separators are removed from numbers. Empty text becomes null.
    """
    return let(
        F.regexp_extract(
            F.regexp_replace(record, _COMMENT_PATTERN, ""), _ROW_PATTERN, 1
        ),
        _parse_cells,
    )
