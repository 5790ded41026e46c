"""Per-page HTML helper used inside the extraction UDFs.

Spark has no HTML reader (its ``xpath_*`` functions need well-formed XML), so each
extraction UDF builds a small element tree and evaluates a subset of CSS selectors
on it.  Tokenizing is one regular-expression scan (tags, comments, declarations,
raw-text ``script``/``style``; entities decoded with ``html.unescape``), which is
several times faster than ``html.parser`` and builds the same tree.  The tree lives
only for the duration of one page; it never becomes a column.

Tree rules follow what browsers and libxml2 do for loose markup: void elements
never hold children, ``p``/``li``/``td``/``tr``/``dt``/``dd`` close implicitly,
a document cut off before ``</html>`` is closed at the end, and the text of
comments, ``script`` and ``style`` is not text of the page.

Selector subset: type selectors, ``*``, ``.class``, ``[attr]``, ``:nth-child(n)``
(an integer; it counts element siblings of any tag), the descendant combinator
(white space) and the child combinator (``>``).  Anything else is refused when
the selector is compiled, which happens on the driver while the plan is built.
Matching is relative to the whole document: a scoped query returns descendants of
the scope, but the leading steps of the selector may match the scope itself or its
ancestors.
"""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape

# Elements that never have content.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)
# Elements whose content is not text of the page.
NON_TEXT_ELEMENTS = frozenset(("script", "style", "template"))
# Start tags that close an open paragraph.
CLOSES_PARAGRAPH = frozenset(
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li dd dt main menu nav ol p pre "
    "section table ul".split()
)
# Elements that stop the search for an open paragraph.
PARAGRAPH_SCOPE = frozenset("html body table td th caption button object marquee applet template".split())


class Element:
    """One element of the tree; the document itself is an Element with tag None.

    ``order`` lists all elements of the page in document order.  The descendants of an
    element are those from its own ``start`` to its ``end`` there.
    """

    __slots__ = ("tag", "_attrs", "_raw", "children", "parent", "pos", "n_elements", "_classes", "order", "start", "end")

    def __init__(self, tag, attrs, parent, raw=""):
        self.tag = tag
        self._attrs = attrs
        self._raw = raw
        self.children = []
        self.parent = parent
        self.n_elements = 0
        self._classes = None
        if parent is None:
            self.pos = 1
            self.order = []
        else:
            self.order = parent.order
            self.order.append(self)
            parent.n_elements += 1
            self.pos = parent.n_elements
            parent.children.append(self)
        self.start = self.end = len(self.order)

    @property
    def attrs(self) -> dict:
        """Attributes, names lower-cased, values entity-decoded (parsed on first use)."""
        if self._attrs is None:
            self._attrs = _attributes(self._raw)
        return self._attrs

    @property
    def classes(self):
        if self._classes is None:
            value = self.attrs.get("class")
            self._classes = frozenset(value.split()) if value else frozenset()
        return self._classes

    def elements(self) -> list[Element]:
        """Descendant elements in document order (not including self)."""
        return self.order[self.start:self.end]

    def discard(self) -> None:
        """Cut the references up the tree of this document, so that its memory is freed at once."""
        for el in self.order:
            el.parent = None
        self.order.clear()

    def text(self) -> str:
        """Descendant text joined without separator, entities decoded, not stripped."""
        if not self.n_elements:
            return "".join(self.children)
        parts = []
        stack = [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    parts.append(child)
                else:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return "".join(parts)

    def text_blocks(self, skip: str) -> list[str]:
        """Each text between two tags or comments, in document order, but for those inside ``skip`` elements."""
        blocks, stack = [], [iter(self.children)]
        while stack:
            for child in stack[-1]:
                if isinstance(child, str):
                    blocks.append(child)
                elif child.tag != skip:
                    stack.append(iter(child.children))
                    break
            else:
                stack.pop()
        return blocks

    def td_children(self) -> int:
        return sum(1 for c in self.children if isinstance(c, Element) and c.tag == "td")


_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"                                   # comment (an unterminated one runs to the end)
    # Start or end tag, or one cut off by the end of the page.  Quotes delimit a value only
    # after "="; possessive repeats keep the scan linear.
    r"|<(/?)([a-zA-Z][^\t\n\f\r />]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')|=)*+)(>|\Z)"
    r"|<[!?][^>]*>",                                        # doctype, declaration, processing instruction
    re.S,
)
_ATTRIBUTE = re.compile(r"([^\s=/>\"']+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]*)))?")
_UNQUOTED_END = re.compile(r"=\s*[^\s\"'=][^\s=]*\Z")
_RAW_TEXT_END = {tag: re.compile(rf"</{tag}\b[^>]*>", re.I) for tag in ("script", "style")}


def _attributes(raw: str) -> dict:
    values = {}
    if raw:
        for m in _ATTRIBUTE.finditer(raw):
            name = m.group(1).lower()
            if name in values:
                continue
            value = m.group(2)
            if value is None:
                value = m.group(3)
            if value is None:
                value = m.group(4) or ""
            values[name] = unescape(value) if "&" in value else value
    return values


# Start tags that end an open element of the same family, searching no further than
# the listed boundary elements.
IMPLIED_END = {
    "td": (("td", "th"), ("tr", "table")),
    "th": (("td", "th"), ("tr", "table")),
    "tr": (("tr",), ("table", "tbody", "thead", "tfoot")),
    "tbody": (("tbody", "thead", "tfoot"), ("table",)),
    "thead": (("tbody", "thead", "tfoot"), ("table",)),
    "tfoot": (("tbody", "thead", "tfoot"), ("table",)),
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "option": (("option",), ("select", "datalist", "optgroup")),
}


class _TreeBuilder:
    """Builds the element tree from a single regular-expression tokenization pass."""

    def __init__(self):
        self.document = Element(None, {}, None)
        self.stack = [self.document]
        self.skip_text = 0
        self.open = defaultdict(int)  # open elements by tag: without any of a tag, none is searched for

    def _pop_to(self, index):
        end = len(self.document.order)
        for el in self.stack[index:]:
            el.end = end
            self.open[el.tag] -= 1
            if el.tag in NON_TEXT_ELEMENTS:
                self.skip_text -= 1
        del self.stack[index:]

    def _close_nearest(self, targets, boundaries):
        for tag in targets:
            if self.open[tag]:
                break
        else:
            return
        stack = self.stack
        for i in range(len(stack) - 1, 0, -1):
            tag = stack[i].tag
            if tag in targets:
                self._pop_to(i)
                return
            if tag in boundaries:
                return

    def feed(self, html: str):
        stack, order = self.stack, self.document.order
        pos, n = 0, len(html)
        while True:
            resume = None
            for m in _TOKEN.finditer(html, pos):
                start = m.start()
                if start > pos and not self.skip_text:
                    data = html[pos:start]
                    stack[-1].children.append(unescape(data) if "&" in data else data)
                pos = m.end()
                slash, tag, raw, closed = m.groups()
                if tag is None:  # comment or declaration
                    continue
                if not closed:  # a tag that the end of the page cuts off is text
                    pos = start
                    break
                tag = tag.lower()
                if slash:
                    for i in range(len(stack) - 1, 0, -1) if self.open[tag] else ():
                        if stack[i].tag == tag:
                            self._pop_to(i)
                            break
                    continue
                if tag in CLOSES_PARAGRAPH and self.open["p"]:
                    self._close_nearest(("p",), PARAGRAPH_SCOPE)
                rule = IMPLIED_END.get(tag)
                if rule is not None:
                    self._close_nearest(*rule)
                self_closing = raw.endswith("/") and _UNQUOTED_END.search(raw) is None
                el = Element(tag, None if raw else {}, stack[-1], raw)
                if tag in VOID_ELEMENTS or self_closing:
                    continue
                stack.append(el)
                self.open[tag] += 1
                if tag in NON_TEXT_ELEMENTS:
                    self.skip_text += 1
                    end = _RAW_TEXT_END.get(tag)
                    if end is not None:
                        close = end.search(html, pos)
                        resume = n if close is None else close.start()
                        break
            if resume is None:
                break
            pos = resume
        if pos < n and not self.skip_text:
            data = html[pos:]
            stack[-1].children.append(unescape(data) if "&" in data else data)
        for el in stack:
            el.end = len(order)


def parse_html(html: str) -> Element:
    """Parse a page into its document element; never raises on loose markup."""
    builder = _TreeBuilder()
    builder.feed(html)
    return builder.document


# --- selectors ---------------------------------------------------------------

_COMPOUND = re.compile(
    r"(?P<tag>\*|[a-zA-Z][a-zA-Z0-9-]*)?"
    r"(?P<rest>(?:\.[-\w]+|\[[-\w]+\]|:nth-child\(\s*\d+\s*\))*)"
)
_PART = re.compile(r"\.([-\w]+)|\[([-\w]+)\]|:nth-child\(\s*(\d+)\s*\)")


class Selector:
    """A compiled selector: a chain of compound steps joined by combinators."""

    __slots__ = ("text", "steps")

    def __init__(self, text: str):
        self.text = text
        steps = []
        combinator = " "
        for token in re.split(r"(\s*>\s*|\s+)", text.strip()):
            if not token:
                continue
            if token.strip() == ">":
                combinator = ">"
                continue
            if token.isspace():
                continue
            m = _COMPOUND.fullmatch(token)
            if not m or not token:
                raise ValueError(f"unsupported selector step {token!r} in {text!r}")
            tag = m.group("tag")
            classes, attrs, nth = [], [], None
            for part in _PART.finditer(m.group("rest")):
                if part.group(1):
                    classes.append(part.group(1))
                elif part.group(2):
                    attrs.append(part.group(2).lower())
                else:
                    nth = int(part.group(3))
            steps.append((combinator, None if tag in (None, "*") else tag.lower(),
                          tuple(classes), tuple(attrs), nth))
            combinator = " "
        if not steps:
            raise ValueError(f"empty selector {text!r}")
        self.steps = tuple(steps)

    def _step_matches(self, el: Element, i: int) -> bool:
        _, tag, classes, attrs, nth = self.steps[i]
        if tag is not None and el.tag != tag:
            return False
        if nth is not None and el.pos != nth:
            return False
        if classes:
            have = el.classes
            for c in classes:
                if c not in have:
                    return False
        for a in attrs:
            if a not in el.attrs:
                return False
        return True

    def matches(self, el: Element, i: int | None = None) -> bool:
        if i is None:
            i = len(self.steps) - 1
        if not self._step_matches(el, i):
            return False
        if i == 0:
            return True
        parent = el.parent
        if self.steps[i][0] == ">":
            return parent is not None and parent.tag is not None and self.matches(parent, i - 1)
        while parent is not None and parent.tag is not None:
            if self.matches(parent, i - 1):
                return True
            parent = parent.parent
        return False

    def _candidates(self, scope: Element):
        """Descendants of scope, in document order, that may match: the cheap tests of the last step."""
        _, tag, classes, _, nth = self.steps[-1]
        found = scope.elements()
        if tag is not None:
            found = [el for el in found if el.tag == tag]
        if nth is not None:
            found = [el for el in found if el.pos == nth]
        if classes:  # An entity may hide a name in the markup.
            name = classes[0]
            found = [el for el in found if name in el._raw or "&" in el._raw]
        return found

    def select(self, scope: Element):
        """All matching descendants of scope, in document order."""
        return [el for el in self._candidates(scope) if self.matches(el)]

    def select_one(self, scope: Element):
        """First matching descendant of scope in document order, or None."""
        for el in self._candidates(scope):
            if self.matches(el):
                return el
        return None
