"""Postcode parsing and London-zone classification as native Spark expressions.

A postcode such as ``SW11 1AB`` splits into an area (``SW``), a district
(``SW11``) and a sector (``SW11-1``).  All of it is regular-expression work
inside the JVM, so it stays in whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from estatelens import config as C

# White space separating postcode parts: ASCII white space and the no-break space.
WHITESPACE = " \t\n\r\f\u000b\u00a0"
_WS_RUN = "[" + WHITESPACE + "]+"


def _tokens(postcode: Column):
    trimmed = F.btrim(postcode, F.lit(WHITESPACE))
    tokens = F.split(trimmed, _WS_RUN)
    blank = postcode.isNull() | (trimmed == F.lit(""))
    return blank, F.get(tokens, 0), F.get(tokens, 1)


def letters_only(c: Column) -> Column:
    return F.regexp_replace(c, "[^A-Za-z]", "")


def letters_and_digits(c: Column) -> Column:
    return F.regexp_replace(c, "[^A-Za-z0-9]", "")


def postcode_parts(postcode: Column, keep_punctuation: bool = False, leading_area: bool = False) -> Column:
    """Struct of (postcode_area, postcode_district, postcode_sector).

    The first token's letters are the area and its letters and digits the
    district; the sector adds '-' and the first character of the second
    token.  A null or blank postcode gives 'Unknown' in all three.  With
    ``keep_punctuation`` the district is the first token as written.  With
    ``leading_area`` the area is the token's leading letters only: ``SW`` for
    ``SW1A 1AA``, where all letters give ``SWA``.
    """
    blank, t1, t2 = _tokens(postcode)
    clean = letters_and_digits(t1)
    unknown = F.lit(C.UNKNOWN)
    area = F.when(blank, unknown).otherwise(
        F.regexp_extract(t1, "^[A-Za-z]*", 0) if leading_area else letters_only(t1))
    district = F.when(blank, unknown).otherwise(t1 if keep_punctuation else clean)
    has_t2 = t2.isNotNull() & (F.length(t2) > 0)
    sector = F.when(blank | ~has_t2, unknown).otherwise(F.concat(clean, F.lit("-"), F.substring(t2, 1, 1)))
    return F.struct(area.alias("postcode_area"), district.alias("postcode_district"),
                    sector.alias("postcode_sector"))


def london_zone(area: Column, district: Column) -> Column:
    """'Central London', 'Greater London' or 'Outside London'; the first matching rule wins."""
    return (
        F.when(area.isin(*C.CENTRAL_LONDON_AREAS) | district.isin(*C.CENTRAL_LONDON_DISTRICTS),
               F.lit(C.CENTRAL_LONDON))
        .when(area.isin(*C.GREATER_LONDON_AREAS), F.lit(C.GREATER_LONDON))
        .otherwise(F.lit(C.OUTSIDE_LONDON))
    )


def inner_outer_zone(postcode: Column, area: Column) -> Column:
    """Area-only classification: 'Inner London', 'Outer London', 'Outside London', or 'Unknown'."""
    blank, _, _ = _tokens(postcode)
    return (
        F.when(blank, F.lit(C.UNKNOWN))
        .when(area.isin(*C.INNER_LONDON_AREAS), F.lit(C.INNER_LONDON))
        .when(area.isin(*C.OUTER_LONDON_AREAS), F.lit(C.OUTER_LONDON))
        .otherwise(F.lit(C.OUTSIDE_LONDON))
    )


def district_letters(district: Column) -> Column:
    return letters_only(district)


def district_number(district: Column) -> Column:
    """All digits of a district joined into an integer, or null when it has none."""
    digits = F.regexp_replace(district, "[^0-9]", "")
    return F.when(F.length(digits) > 0, digits.try_cast("int"))


def decode_property_type(code: Column) -> Column:
    """Property-type label for a code; unknown codes give null."""
    pairs = []
    for k, v in C.PROPERTY_TYPE_LABELS.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), code)
