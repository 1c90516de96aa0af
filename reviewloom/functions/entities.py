"""HTML5 entity decoding that matches `html.unescape` and runs entirely in the JVM."""

import html
from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from reviewloom.functions.literals import collection_literal

_ENTITY_PATTERN = "&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z0-9]+);?"
_STRING_MAP_TYPE = "map<string,string>"

# Spark map lookups are linear scans, so put the common HTML 4 entities first.
_NAMED_ENTITIES = {
    f"&{name}": html5[name]
    for name in sorted(html5, key=lambda name: name[:-1] not in name2codepoint)
    if name.endswith(";")
}
# Entities that need no semicolon, sorted so that the regex prefers the longest match.
_LEGACY_ENTITIES = {
    f"&{name}": html5[name]
    for name in sorted(html5, key=len, reverse=True)
    if not name.endswith(";")
}
# Control codes, which are dropped or decoded as Windows-1252.
_CONTROL_REPLACEMENTS = {
    code: text
    for code in range(0xA0)
    if (text := html.unescape(f"&#{code};")) != chr(code)
}


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in a single pass, leaving unknown names unchanged."""
    segments = F.split(text, _ENTITY_PATTERN)
    entities = F.regexp_extract_all(text, F.lit(_ENTITY_PATTERN), 0)
    decoded = F.zip_with(
        segments,
        entities,
        lambda segment, entity: F.concat_ws("", segment, _decode_entity(entity)),
    )
    return F.array_join(decoded, "")


def _decode_entity(entity: Column) -> Column:
    return F.when(entity.startswith("&#"), _decode_numeric_entity(entity)).otherwise(
        _decode_named_entity(entity)
    )


def _decode_named_entity(entity: Column) -> Column:
    legacy_name = F.regexp_extract(entity, f"^(?:{'|'.join(_LEGACY_ENTITIES)})", 0)
    return F.coalesce(
        F.try_element_at(collection_literal(_NAMED_ENTITIES, _STRING_MAP_TYPE), entity),
        F.replace(
            entity,
            legacy_name,
            F.try_element_at(
                collection_literal(_LEGACY_ENTITIES, _STRING_MAP_TYPE), legacy_name
            ),
        ),
        entity,
    )


def _decode_numeric_entity(entity: Column) -> Column:
    # Eight significant digits already exceed the Unicode range, and more could overflow.
    decimal = F.regexp_extract(entity, "^&#0*([0-9]{1,8})", 1)
    hexadecimal = F.regexp_extract(entity, "^&#[xX]0*([0-9a-fA-F]{1,8})", 1)
    codepoint = F.coalesce(
        decimal.try_cast("long"), F.conv(hexadecimal, 16, 10).cast("long")
    )
    # Prepend a byte order mark so that the decoder does not strip a real U+FEFF.
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(codepoint), 8, "0")))
    replacement = F.try_element_at(
        collection_literal(_CONTROL_REPLACEMENTS, _STRING_MAP_TYPE),
        codepoint.cast("string"),
    )
    is_invalid = (codepoint > 0x10FFFF) | codepoint.between(0xD800, 0xDFFF)
    is_noncharacter = codepoint.between(0xFDD0, 0xFDEF) | (
        codepoint.bitwiseAND(0xFFFE) == 0xFFFE
    )
    return (
        F.when(is_invalid, "\N{REPLACEMENT CHARACTER}")
        .when(is_noncharacter, "")
        .otherwise(F.coalesce(replacement, F.decode(utf32, "UTF-32")))
    )
