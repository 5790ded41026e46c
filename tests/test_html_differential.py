"""The regex tokenizer builds the same tree as html.parser on every stored page."""

import os

import pyarrow.parquet as pq
import pytest

from pagetables.functions.html import parse_html
from stdlib_html_tree import stdlib_parse


def flatten(el):
    res = []

    def walk(n):
        if isinstance(n, str):
            res.append(("t", n))
            return
        res.append(("<", n.tag, tuple(sorted(n.attrs.items())), n.pos))
        for c in n.children:
            walk(c)
        res.append((">", n.tag))
    walk(el)
    return merge_text(res)


def merge_text(items):
    out = []
    for it in items:
        if it[0] == "t" and out and out[-1][0] == "t":
            out[-1] = ("t", out[-1][1] + it[1])
        else:
            out.append(it)
    return [it for it in out if it != ("t", "")]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_same_tree_as_html_parser(data_root, folder):
    table = pq.read_table(os.path.join(data_root, folder, "site_pages.parquet"), columns=["html"])
    pages = [h for h in table.column("html").to_pylist() if h is not None]
    assert pages
    for html in pages:
        assert flatten(parse_html(html)) == flatten(stdlib_parse(html))


@pytest.mark.parametrize("html", [
    "<p title='a>b'>x</p>", "<a href=\"/x?a=1&amp;b=2\">l</a>", "<br/><div/>t", "a < b <3 c",
    "<script>var s = '<b>';</script><b>ok</b>", "<DIV CLASS=A>x</DIV>", "<!DOCTYPE html><?xml x?><p>y",
    "<p>a &copy; &middot; &#169; &#xA9; &nosuch; &amp</p>", "<ul><li>1<li>2</ul>", "<td>cut <b",
])
def test_same_tree_on_odd_markup(html):
    assert flatten(parse_html(html)) == flatten(stdlib_parse(html))


def test_unterminated_comment_runs_to_the_end_as_browsers_do():
    assert parse_html("a <!-- b <p>c").text() == "a "
