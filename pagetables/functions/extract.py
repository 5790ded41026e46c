"""Column functions that extract records from an HTML column.

Each spec below describes one shape of result.  ``page_extractor`` combines any
number of named specs into one Arrow-batched UDF, so a page is parsed once however
many things are read from it.  The UDF returns raw strings (unstripped text,
attribute values as written) or NULL for a missing element; an empty element gives
``''``.  Stripping, casting, repair and filtering are left to native Spark
expressions (see ``pagetables.functions.text``).

Specs (selectors are compiled on the driver, so a bad selector fails at plan time):

* ``Records(selector, fields)`` — one struct per matching element, in document
  order, with a 1-based ``pos``: array<struct<pos, fields...>>.
* ``Sections(kinds, heading, rows, fields)`` — a two-level unnest: one struct per
  section (``kind``, 1-based ``section_pos`` within its kind, ``heading``) holding
  its rows (``row_pos``, ``cells`` = number of ``td`` children, fields...).
* ``FirstRecord(container, fields)`` — fields read inside the first matching
  container: struct<found, fields...>.
* ``FirstText(selector)`` — text of the first match in the document.
* ``AllAttributes(selector, attribute)`` — the attribute of every match.
* ``Elements(selector, attribute)`` — every match itself: array<struct<pos, text, value>>,
  where ``value`` is its own attribute.
* ``TextBlocks()`` — every text between two neighbouring tags or comments, outside ``head``.

A field is ``Field(name, selector)`` for text, ``Field(name, selector,
attribute="href")`` for an attribute, and ``document=True`` evaluates the selector
against the whole page instead of the record.
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from typing import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import types as T
from pyspark.sql.functions import arrow_udf

from pagetables.functions import html as _html
from pagetables.functions.html import Element, Selector, parse_html

# Python workers need not have this package installed: the UDFs carry the page
# helper and this module with them.
cloudpickle.register_pickle_by_value(_html)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Pages of about this length together are held as Python objects at once; those take many times the memory of Arrow's.
SLICE_CHARACTERS = 1_000_000


@dataclass(frozen=True)
class Field:
    name: str
    selector: str
    attribute: str | None = None
    document: bool = False

    def compile(self):
        return (self.name, Selector(self.selector), self.attribute, self.document)


def _read(scope: Element, document: Element, compiled):
    _, selector, attribute, on_document = compiled
    el = selector.select_one(document if on_document else scope)
    if el is None:
        return None
    if attribute is None:
        return el.text()
    return el.attrs.get(attribute)


def _field_types(fields: Sequence[Field]):
    return [T.StructField(f.name, T.StringType()) for f in fields]


@dataclass(frozen=True)
class Records:
    selector: str
    fields: tuple

    def spark_type(self):
        return T.ArrayType(T.StructType([T.StructField("pos", T.IntegerType())] + _field_types(self.fields)))

    def compile(self):
        sel = Selector(self.selector)
        fields = [f.compile() for f in self.fields]

        def run(doc):
            return [
                dict({"pos": i}, **{c[0]: _read(el, doc, c) for c in fields})
                for i, el in enumerate(sel.select(doc), 1)
            ]
        return run


@dataclass(frozen=True)
class Sections:
    kinds: tuple  # ((kind, selector), ...)
    heading: str
    rows: str
    fields: tuple

    def spark_type(self):
        row = T.StructType(
            [T.StructField("row_pos", T.IntegerType()), T.StructField("cells", T.IntegerType())]
            + _field_types(self.fields)
        )
        return T.ArrayType(T.StructType([
            T.StructField("kind", T.StringType()),
            T.StructField("section_pos", T.IntegerType()),
            T.StructField("heading", T.StringType()),
            T.StructField("rows", T.ArrayType(row)),
        ]))

    def compile(self):
        kinds = [(k, Selector(s)) for k, s in self.kinds]
        heading = Selector(self.heading)
        rows = Selector(self.rows)
        fields = [f.compile() for f in self.fields]

        def run(doc):
            out = []
            for kind, sel in kinds:
                for spos, section in enumerate(sel.select(doc), 1):
                    h = heading.select_one(section)
                    out.append({
                        "kind": kind,
                        "section_pos": spos,
                        "heading": None if h is None else h.text(),
                        "rows": [
                            dict({"row_pos": rpos, "cells": tr.td_children()},
                                 **{c[0]: _read(tr, doc, c) for c in fields})
                            for rpos, tr in enumerate(rows.select(section), 1)
                        ],
                    })
            return out
        return run


@dataclass(frozen=True)
class FirstRecord:
    container: str
    fields: tuple

    def spark_type(self):
        return T.StructType([T.StructField("found", T.BooleanType())] + _field_types(self.fields))

    def compile(self):
        sel = Selector(self.container)
        fields = [f.compile() for f in self.fields]

        def run(doc):
            el = sel.select_one(doc)
            if el is None:
                return dict({"found": False}, **{c[0]: (_read(doc, doc, c) if c[3] else None) for c in fields})
            return dict({"found": True}, **{c[0]: _read(el, doc, c) for c in fields})
        return run


@dataclass(frozen=True)
class FirstText:
    selector: str

    def spark_type(self):
        return T.StringType()

    def compile(self):
        sel = Selector(self.selector)

        def run(doc):
            el = sel.select_one(doc)
            return None if el is None else el.text()
        return run


@dataclass(frozen=True)
class AllAttributes:
    selector: str
    attribute: str

    def spark_type(self):
        return T.ArrayType(T.StringType())

    def compile(self):
        sel = Selector(self.selector)
        attr = self.attribute

        def run(doc):
            return [el.attrs.get(attr) for el in sel.select(doc)]
        return run


@dataclass(frozen=True)
class Elements:
    selector: str
    attribute: str

    def spark_type(self):
        return T.ArrayType(T.StructType([T.StructField("pos", T.IntegerType())] + [
            T.StructField(n, T.StringType()) for n in ("text", "value")]))

    def compile(self):
        sel = Selector(self.selector)
        attr = self.attribute

        def run(doc):
            return [{"pos": i, "text": el.text(), "value": el.attrs.get(attr)} for i, el in enumerate(sel.select(doc), 1)]
        return run


@dataclass(frozen=True)
class TextBlocks:
    def spark_type(self):
        return T.ArrayType(T.StringType())

    def compile(self):
        return lambda doc: doc.text_blocks("head")


def _arrow_type(dt):
    if isinstance(dt, T.StringType):
        return pa.string()
    if isinstance(dt, T.IntegerType):
        return pa.int32()
    if isinstance(dt, T.BooleanType):
        return pa.bool_()
    if isinstance(dt, T.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, T.StructType):
        return pa.struct([(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(f"unsupported type {dt}")


def page_extractor(**parts):
    """Build ``f(html_column) -> struct<part...>`` that parses each page once.

    A NULL html gives a NULL struct.  The UDF is marked non-deterministic so that
    Catalyst evaluates it once per row even when several fields of its result are
    used downstream.
    """
    names = list(parts)
    return_type = T.StructType([T.StructField(n, parts[n].spark_type()) for n in names])
    arrow_type = _arrow_type(return_type)
    runners = [(n, parts[n].compile()) for n in names]

    def extract(html: pa.Array) -> pa.Array:
        done, out, size = [], [], 0
        for page in html:
            page = page.as_py()
            if page is None:
                out.append(None)
                continue
            doc = parse_html(page)
            out.append({n: run(doc) for n, run in runners})
            doc.discard()
            size += len(page)
            if size > SLICE_CHARACTERS:
                done.append(pa.array(out, type=arrow_type))
                out, size = [], 0
        return pa.concat_arrays([*done, pa.array(out, type=arrow_type)])

    udf = arrow_udf(extract, return_type).asNondeterministic()

    def apply(html: Column | str) -> Column:
        return udf(html)
    apply.return_type = return_type
    return apply
