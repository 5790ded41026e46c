"""DataFrame operators that extract records from any HTML column.

Each operator parses the page once (one Arrow UDF evaluation per row) and unnests
with native generators, keeping the input row's other columns:

* ``extract_records``      — one row per element matching a selector, with fields
  read inside it (``pos`` is its 1-based document-order position; NULL fields for a
  page without matches are dropped, use ``outer=True`` to keep such pages).
* ``extract_text``         — the text of the first match, stripped.
* ``extract_links``        — one row per matching element with an attribute (``href``
  by default), optionally with a base URL column put in front, never resolved.
* ``extract_elements``     — one row per field and element that the field's selector
  matches, with the element's own text and attribute.
* ``extract_sections``     — two-level unnest: sections by kind, then their rows,
  with the section's heading copied to each row.
* ``extract_first_record`` — fields read inside the first matching container, as
  columns (``found`` tells whether the container exists).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.functions.extract import (AllAttributes, Elements, Field, FirstRecord, FirstText, Records,
                                          Sections, page_extractor)
from pagetables.functions.text import strip_text


def _fields(fields: dict) -> tuple:
    out = []
    for name, spec in fields.items():
        if isinstance(spec, tuple):
            selector, attribute = spec
            out.append(Field(name, selector, attribute=attribute))
        else:
            out.append(Field(name, spec))
    return tuple(out)


def extract_records(df: DataFrame, html: str, selector: str, fields: dict, outer: bool = False) -> DataFrame:
    """``fields`` maps names to a selector (text) or (selector, attribute)."""
    spec = Records(selector, _fields(fields))
    parsed = df.withColumn("_parsed", page_extractor(records=spec)(F.col(html)))
    gen = F.inline_outer if outer else F.inline
    return parsed.select(*df.columns, gen(F.col("_parsed.records")))


def extract_text(df: DataFrame, html: str, selector: str, name: str = "text") -> DataFrame:
    ex = page_extractor(text=FirstText(selector))
    return df.withColumn(name, strip_text(ex(F.col(html)).getField("text")))


def extract_links(df: DataFrame, html: str, selector: str = "a[href]", attribute: str = "href",
                  base_url: str | None = None, name: str = "link") -> DataFrame:
    ex = page_extractor(values=AllAttributes(selector, attribute))
    out = df.select(*df.columns, F.explode(ex(F.col(html)).getField("values")).alias(name))
    if base_url is not None:
        out = out.withColumn(name, F.concat(F.col(base_url), F.col(name)))
    return out


def extract_elements(df: DataFrame, html: str, fields: dict, keep: list, attribute: str = "href") -> DataFrame:
    """``fields`` maps field names to selectors; ``keep`` names the columns of ``df`` to carry along.

    Adds field, pos (1-based among the field's matches), text (stripped) and the attribute
    as written.  A page without matches, or without html, gives no rows.
    """
    names = list(fields)
    ex = page_extractor(**{f"f{i}": Elements(fields[n], attribute) for i, n in enumerate(names)})
    parsed = df.select(F.struct(*keep).alias("_kept"), ex(F.col(html)).alias("_parsed"))
    matches = F.array(*[F.struct(F.lit(n).alias("field"), F.col(f"_parsed.f{i}").alias("elements")) for i, n in enumerate(names)])
    out = parsed.select("_kept", F.inline(matches)).select("_kept", "field", F.inline("elements"))
    return out.select("_kept.*", "field", "pos", strip_text("text").alias("text"), F.col("value").alias(attribute))


def extract_sections(df: DataFrame, html: str, kinds: dict, heading: str, rows: str, fields: dict) -> DataFrame:
    """``kinds`` maps a section kind to its selector; one output row per row of a section."""
    spec = Sections(tuple(kinds.items()), heading, rows, _fields(fields))
    parsed = df.withColumn("_parsed", page_extractor(sections=spec)(F.col(html)))
    sections = parsed.select(*df.columns, F.inline(F.col("_parsed.sections")))
    return sections.select(*df.columns, "kind", "section_pos", strip_text("heading").alias("heading"),
                           F.inline("rows"))


def extract_first_record(df: DataFrame, html: str, container: str, fields: dict) -> DataFrame:
    spec = FirstRecord(container, _fields(fields))
    parsed = df.withColumn("_parsed", page_extractor(record=spec)(F.col(html)))
    return parsed.select(*df.columns, "_parsed.record.*")
