"""Tree building and selector matching on loose markup."""

import gc
import time

import pytest

from pagetables.functions.html import Element, Selector, parse_html


def texts(html, sel):
    return [el.text() for el in Selector(sel).select(parse_html(html))]


def test_text_joins_descendants_without_separator_and_decodes_entities():
    assert texts("<td>A<br>B &amp; C</td>", "td") == ["AB & C"]


def test_comments_and_scripts_are_not_text_or_markup():
    html = "<div><!-- <a href='/x'>x</a> --><script>if (a) {'</p>'} <a href='/y'></script>t</div>"
    assert texts(html, "div") == ["t"]
    assert Selector("a").select(parse_html(html)) == []


def test_unclosed_paragraphs_and_cells_close_implicitly():
    html = "<table><tr><td><p>a<p>b<p>c</td><td>x<tr><td>y</table>"
    doc = parse_html(html)
    assert [e.text() for e in Selector("td > p:nth-child(3)").select(doc)] == ["c"]
    assert [e.text() for e in Selector("tr:nth-child(2) > td").select(doc)] == ["y"]
    assert [len(Selector("td").select(tr)) for tr in Selector("tr").select(doc)] == [2, 1]


def test_nth_child_counts_element_siblings_of_any_tag():
    html = "<div><b>x</b> text <span>1</span><span>2</span></div>"
    assert texts(html, "span:nth-child(2)") == ["1"]
    assert texts(html, "span:nth-child(3)") == ["2"]


def test_classes_in_any_order_and_attribute_presence():
    doc = parse_html('<table class="table-sm table table-bordered table-striped"></table><a>no</a><a href>y</a>')
    assert Selector("table.table.table-striped.table-bordered.table-sm").select_one(doc) is not None
    a = Selector("a[href]").select(doc)
    assert len(a) == 1 and a[0].attrs["href"] == ""


def test_scoped_selector_leading_steps_may_match_ancestors():
    doc = parse_html("<ul><li><div><span>n</span></div></li></ul>")
    entry = Selector("li > div").select_one(doc)
    assert [e.text() for e in Selector("li span").select(entry)] == ["n"]
    assert Selector("div").select(entry) == []


def test_void_elements_and_cut_off_documents():
    doc = parse_html("<html><head><meta charset=utf-8><link rel=a><title>T</title></head><body><p>x")
    assert Selector("head > title:nth-child(3)").select_one(doc).text() == "T"
    assert Selector("body > p").select_one(doc).text() == "x"


@pytest.mark.parametrize("bad", ["a:hover", "div ~ p", "a[href='x']", "div + p", ""])
def test_unsupported_selectors_are_refused(bad):
    with pytest.raises(ValueError):
        Selector(bad)


def test_loose_tags_are_read_in_linear_time():
    started = time.perf_counter()
    assert parse_html("<b>x</b><p " + "a" * 100_000).text() == "x<p " + "a" * 100_000
    assert parse_html("<a class=navbar-x title=Don't>x</a>").text() == "x"
    assert time.perf_counter() - started < 1


def test_quotes_inside_unquoted_values_delimit_nothing():
    row = parse_html("<table><tr><td title=Don't>a<td>b<td title=Won't>c<td>d</table>")
    assert [el.text() for el in Selector("td").select(row)] == ["a", "b", "c", "d"]


def test_slash_at_the_end_of_an_unquoted_link_belongs_to_it():
    link = Selector("a").select_one(parse_html("<a href=/subject/1/>Alpha</a>"))
    assert (link.attrs["href"], link.text()) == ("/subject/1/", "Alpha")


def test_unclosed_and_stray_tags_parse_in_linear_time():
    for page in ("<i>" * 50_000 + "</b>" * 50_000, "<div>" * 100_000, "<li>" * 100_000, "<td>" * 100_000):
        started = time.monotonic()
        parse_html(page)
        assert time.monotonic() - started < 3


def test_page_tree_is_freed_without_garbage_collection():
    gc.collect()
    gc.disable()
    try:
        page = parse_html("<table><tr><td>a<td>b</table>" * 50)
        page.discard()
        del page
        assert not any(isinstance(o, Element) for o in gc.get_objects())
    finally:
        gc.enable()
