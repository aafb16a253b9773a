"""Text helpers built from Spark's own string and array functions.

Everything here returns a ``Column`` expression that runs inside the JVM,
so page parsing stays in whole-stage code (or in Spark's interpreted
higher-order functions) and never leaves for a Python worker.
"""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's ``str.strip()`` treats as white space: ASCII white
# space, every Unicode separator (U+00A0, U+2000-U+200A, U+3000, ...), the
# information separators U+001C-U+001F and NEL (U+0085).
WS = r"[\s\p{Z}\x{1C}-\x{1F}\x{85}]"

# Named character references decoded in text and attribute values: all that HTML defines with a semicolon.
NAMED_ENTITIES = {name[:-1]: text for name, text in html5.items() if name.endswith(";")}

_ENTITY_TOKEN = r"&(?:#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]{0,31});|[^&]+|&"


def ustrip(col: Column) -> Column:
    """Remove leading and trailing white space, Unicode separators included."""
    return F.regexp_replace(col, rf"^{WS}+|{WS}+\z", "")


def strip_tags(col: Column) -> Column:
    """Delete every ``<...>`` tag, keeping the text between them."""
    return F.regexp_replace(col, r"<[^>]+>", "")


def first_group(col: Column, pattern: str, group: int = 1) -> Column:
    """First match's group, or NULL when the pattern does not match.

    ``regexp_extract`` returns '' both for "no match" and "empty match";
    taking element 0 of ``regexp_extract_all`` keeps the two apart.
    """
    return F.get(F.regexp_extract_all(col, F.lit(pattern), F.lit(group)), 0)


def first_match(col: Column, pattern: str, group: int = 1) -> Column:
    """Group of the first match, '' when there is none (scans only up to the first match).

    Use where an empty value and a missing one mean the same thing.
    """
    return F.regexp_extract(col, pattern, group)


def _char_from_code_point(cp: Column) -> Column:
    """The one-character string for a Unicode code point, via UTF-16BE bytes."""
    bmp = F.decode(F.unhex(F.lpad(F.hex(cp), 4, "0")), "UTF-16BE")
    off = cp - F.lit(0x10000)
    hi = F.lit(0xD800) + F.shiftright(off, 10)
    lo = F.lit(0xDC00) + off.bitwiseAND(F.lit(0x3FF))
    astral = F.decode(F.unhex(F.concat(F.hex(hi), F.hex(lo))), "UTF-16BE")
    surrogate = (cp >= 0xD800) & (cp <= 0xDFFF)
    return (
        F.when((cp <= 0) | surrogate | (cp > 0x10FFFF), F.lit("\ufffd"))
        .when(cp < 0x10000, bmp)
        .otherwise(astral)
    )


def _decode_token(t: Column) -> Column:
    # One literal, which Spark turns into a map once per plan.
    named = F.str_to_map(
        F.lit("\x02".join(f"&{name};\x01{text}" for name, text in NAMED_ENTITIES.items())), F.lit("\x02"), F.lit("\x01")
    )
    # Leading zeros do not count; longer numbers are beyond any character.
    beyond = F.lit(0x110000).cast("long")
    hex_cp = F.conv(F.regexp_extract(t, r"^&#[xX]0*([0-9a-fA-F]{1,7});$", 1), 16, 10).try_cast("long")
    dec_cp = F.regexp_extract(t, r"^&#0*([0-9]{1,8});$", 1).try_cast("long")
    return (
        F.when(t.rlike(r"^&#[xX][0-9a-fA-F]+;$"), _char_from_code_point(F.coalesce(hex_cp, beyond)))
        .when(t.rlike(r"^&#[0-9]+;$"), _char_from_code_point(F.coalesce(dec_cp, beyond)))
        .when(t.rlike(r"^&[A-Za-z][A-Za-z0-9]*;$"), F.coalesce(named[t], t))
        .otherwise(t)
    )


def bind(col: Column, body) -> Column:
    """``body(x)`` with ``x`` bound to ``col`` evaluated once (a one-element ``transform``).

    Spark does not share a sub-expression that is used inside a lambda or a
    conditional branch, so an expensive input referenced several times is
    bound to a lambda variable instead.
    """
    return F.get(F.transform(F.array(col), body), 0)


def decode_entities(col: Column) -> Column:
    """Decode HTML character references (named ones above and all numeric ones).

    Strings without '&' pass through untouched; the rest are tokenised into
    references and plain runs, each reference mapped and the pieces rejoined.
    """

    def decode(s: Column) -> Column:
        tokens = F.regexp_extract_all(s, F.lit(_ENTITY_TOKEN), F.lit(0))
        return F.when(F.instr(s, "&") == 0, s).otherwise(F.array_join(F.transform(tokens, _decode_token), ""))

    return bind(col, decode)


def remove_spaces(col: Column) -> Column:
    """Delete every space and newline, then strip what white space is left."""
    return ustrip(F.translate(col, " \n", ""))


def digits_to_ascii(col: Column) -> Column:
    """Map full-width digits to ASCII ones, as Python's ``int()`` reads them."""
    return F.translate(col, "０１２３４５６７８９", "0123456789")


def parse_int(col: Column) -> Column:
    """Integer value of a text, surrounding white space allowed; NULL otherwise."""
    t = digits_to_ascii(ustrip(col))
    return F.when(t.rlike(r"^[+-]?[0-9]+(?:_[0-9]+)*\z"), F.regexp_replace(t, "_", "").try_cast("long"))
