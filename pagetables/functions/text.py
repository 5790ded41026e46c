"""Native Column functions for cleaning and repairing extracted text.

All of these are plain Spark expressions (whole-stage codegen, no Python).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The 29 characters Python's str.isspace() accepts, which str.strip() removes:
# TAB LF VT FF CR, FS GS RS US, SPACE, NEL, NBSP, OGHAM SPACE MARK,
# EN QUAD .. HAIR SPACE (U+2000-U+200A), LINE SEPARATOR, PARAGRAPH SEPARATOR,
# NARROW NBSP, MEDIUM MATHEMATICAL SPACE, IDEOGRAPHIC SPACE.
UNICODE_WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f\x20\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# A course code at the start of a name: F23L, study level 1-3, season S or W, then
# three decimal digits of any script.  Case-sensitive; anchored at the start only.
COURSE_CODE_PREFIX = r"^F23L[1-3][SW]\p{Nd}{3}"

WINTER_SEASON_TEXT = "Зимски"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c) -> Column:
    """Remove Unicode white space from both ends; inner white space stays."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def has_edge_whitespace(c) -> Column:
    """True when a non-NULL value starts or ends with Unicode white space."""
    c = _col(c)
    return c != strip_text(c)


def is_blank(c) -> Column:
    """True for '' or a value of white space only."""
    return strip_text(c) == F.lit("")


def parse_int(c) -> Column:
    """ASCII digits only → INT; anything else (signs, '1_0', non-ASCII digits, '') → NULL."""
    c = _col(c)
    return F.when(c.rlike("^[0-9]+$"), c.try_cast("int"))


def has_code_prefix(c) -> Column:
    return _col(c).rlike(COURSE_CODE_PREFIX)


def code_from_name(c) -> Column:
    """Text before the first ASCII space, upper-cased."""
    return F.upper(F.substring_index(_col(c), " ", 1))


def name_without_code(c) -> Column:
    """Text after the first ASCII space, or '' when there is none."""
    return F.regexp_replace(_col(c), "^[^ ]* ?", "")


def repair_code(code, name) -> tuple[Column, Column]:
    """(code, name) after moving a code written in front of the name into the code.

    Both results read the original name, so use them in one ``select`` or
    ``withColumns``.
    """
    code, name = _col(code), _col(name)
    hit = F.coalesce(has_code_prefix(name), F.lit(False))
    return (
        F.when(hit, code_from_name(name)).otherwise(code),
        F.when(hit, name_without_code(name)).otherwise(name),
    )


def season_from_text(c) -> Column:
    """Exactly the winter label gives WINTER; anything else, NULL included, SUMMER."""
    return F.when(_col(c) == F.lit(WINTER_SEASON_TEXT), F.lit("WINTER")).otherwise(F.lit("SUMMER"))


def course_type_from_flag(c) -> Column:
    """True gives ELECTIVE; false or NULL gives MANDATORY."""
    return F.when(_col(c), F.lit("ELECTIVE")).otherwise(F.lit("MANDATORY"))


def usable_page(status="status", html="html") -> Column:
    """Filter for fetches that can be parsed: status 200 with a body.

    NULL (not false) when the status is NULL, which a filter drops like false; kept
    free of wrappers so Spark pushes it into the Parquet scan.
    """
    return (_col(status) == 200) & _col(html).isNotNull()


def is_usable_page(status="status", html="html") -> Column:
    """The same test as a flag that is never NULL."""
    return F.coalesce(usable_page(status, html), F.lit(False))
