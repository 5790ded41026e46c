"""A tree builder on the standard library's html.parser, for differential tests."""

from html.parser import HTMLParser

from pagetables.functions.html import (CLOSES_PARAGRAPH, NON_TEXT_ELEMENTS, PARAGRAPH_SCOPE, VOID_ELEMENTS,
                                       Element)


class StdlibTreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.document = Element(None, {}, None)
        self.stack = [self.document]
        self.skip_text = 0

    # --- implied end tags -------------------------------------------------
    def _pop_to(self, index):
        for el in self.stack[index:]:
            if el.tag in NON_TEXT_ELEMENTS:
                self.skip_text -= 1
        del self.stack[index:]

    def _close_nearest(self, targets, boundaries):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in targets:
                self._pop_to(i)
                return
            if tag in boundaries:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_PARAGRAPH:
            self._close_nearest(("p",), PARAGRAPH_SCOPE)
        if tag in ("td", "th"):
            self._close_nearest(("td", "th"), ("tr", "table"))
        elif tag == "tr":
            self._close_nearest(("tr",), ("table", "tbody", "thead", "tfoot"))
        elif tag in ("tbody", "thead", "tfoot"):
            self._close_nearest(("tbody", "thead", "tfoot"), ("table",))
        elif tag == "li":
            self._close_nearest(("li",), ("ul", "ol", "menu"))
        elif tag in ("dt", "dd"):
            self._close_nearest(("dt", "dd"), ("dl",))
        elif tag == "option":
            self._close_nearest(("option",), ("select", "datalist", "optgroup"))
        values = {}
        for name, value in attrs:
            if name not in values:
                values[name] = "" if value is None else value
        el = Element(tag, values, self.stack[-1])
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)
            if tag in NON_TEXT_ELEMENTS:
                self.skip_text += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_ELEMENTS and self.stack[-1].tag == tag:
            self._pop_to(len(self.stack) - 1)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._pop_to(i)
                return

    def handle_data(self, data):
        if not self.skip_text:
            self.stack[-1].children.append(data)


def stdlib_parse(html: str) -> Element:
    """Parse a page into its document element; never raises on loose markup."""
    builder = StdlibTreeBuilder()
    try:
        builder.feed(html)
        builder.close()
    except Exception:  # html.parser may give up on pathological input; keep what was built
        pass
    return builder.document
