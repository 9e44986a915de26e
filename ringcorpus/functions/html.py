"""Tolerant HTML reading for page extraction.

Spark has no HTML parser, so page parsing is the one place where per-row
Python runs. The standard library tokenizer is wrapped with a small element
stack that repairs the broken markup found on crawled pages (unclosed ``<p>``,
``<li>``, table cells, stray end tags). Everything here works on a single
page; the Spark side lives in :mod:`ringcorpus.functions.html_udfs`.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

# Elements that never have content.
VOID_TAGS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)

# A start tag from this set closes an open paragraph.
CLOSES_P = frozenset(
    (
        "address article aside blockquote center details dialog dir div dl fieldset "
        "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu "
        "nav ol p pre section table ul dd dt"
    ).split()
)

# Elements whose text never reaches the reader.
HIDDEN_TAGS = frozenset(("script", "style", "noscript"))
RAW_TEXT_TAGS = frozenset(("script", "style"))

# Implied end tags: opening the key closes the nearest open element of the
# first set, unless an element of the second set is met first.
IMPLIED_END = {
    "li": (frozenset(("li",)), frozenset(("ul", "ol", "table"))),
    "dt": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "dd": (frozenset(("dt", "dd")), frozenset(("dl", "table"))),
    "tr": (frozenset(("tr", "td", "th")), frozenset(("table",))),
    "td": (frozenset(("td", "th")), frozenset(("tr", "table"))),
    "th": (frozenset(("td", "th")), frozenset(("tr", "table"))),
    "option": (frozenset(("option",)), frozenset(("select",))),
    "thead": (frozenset(("tbody", "thead", "tfoot", "tr", "td", "th")), frozenset(("table",))),
    "tbody": (frozenset(("tbody", "thead", "tfoot", "tr", "td", "th")), frozenset(("table",))),
    "tfoot": (frozenset(("tbody", "thead", "tfoot", "tr", "td", "th")), frozenset(("table",))),
}
P_SCOPE_STOP = frozenset(("table", "td", "th", "caption", "button", "object", "template", "html"))

_WS_RUN = re.compile(r"\s+")


class Element:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag, attrs, parent):
        self.tag = tag
        self.attrs = attrs
        self.children = []
        self.parent = parent

    def classes(self):
        return (self.attrs.get("class") or "").split()


class Text:
    """A text node; ``kind`` is ``text``, ``raw`` (script/style body) or ``comment``."""

    __slots__ = ("data", "kind", "parent")

    def __init__(self, data, kind, parent):
        self.data = data
        self.kind = kind
        self.parent = parent


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Element("#document", {}, None)
        self.stack = [self.root]
        self.markup = 0  # tags, comments and declarations so far
        self.text_at = -1  # the same when the last text came

    # -- structure -------------------------------------------------------
    def _close_to(self, index):
        del self.stack[index:]

    def _find_open(self, targets, stops):
        for i in range(len(self.stack) - 1, 0, -1):
            tag = self.stack[i].tag
            if tag in targets:
                return i
            if tag in stops:
                return -1
        return -1

    def handle_starttag(self, tag, attrs):
        self.markup += 1
        if tag in CLOSES_P:
            i = self._find_open(("p",), P_SCOPE_STOP)
            if i > 0:
                self._close_to(i)
        rule = IMPLIED_END.get(tag)
        if rule is not None:
            while (i := self._find_open(*rule)) > 0:
                self._close_to(i)
        amap = {}
        for name, value in attrs:
            if name not in amap:
                amap[name] = "" if value is None else value
        parent = self.stack[-1]
        el = Element(tag, amap, parent)
        parent.children.append(el)
        if tag not in VOID_TAGS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID_TAGS and self.stack[-1].tag == tag:
            self.stack.pop()

    def handle_endtag(self, tag):
        self.markup += 1
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                self._close_to(i)
                return

    # -- content ---------------------------------------------------------
    def handle_data(self, data):
        if not data:
            return
        if self.text_at == self.markup:  # the tokenizer cuts a text at a bare "<"
            self.stack[-1].children[-1].data += data
            return
        parent = self.stack[-1]
        kind = "raw" if parent.tag in RAW_TEXT_TAGS else "text"
        parent.children.append(Text(data, kind, parent))
        self.text_at = self.markup

    def handle_decl(self, decl):
        self.markup += 1

    def handle_pi(self, data):
        self.markup += 1

    def unknown_decl(self, data):
        self.markup += 1

    def handle_comment(self, data):
        self.markup += 1
        parent = self.stack[-1]
        parent.children.append(Text(data, "comment", parent))


def parse(html: str | None) -> Element:
    """Parse a page into a repaired element tree; ``None`` gives an empty tree."""
    builder = _TreeBuilder()
    if html:
        builder.feed(html)
        builder.close()
    return builder.root


def iter_nodes(node: Element):
    """Yield every element and text node below ``node`` in document order."""
    stack = list(reversed(node.children))
    while stack:
        cur = stack.pop()
        yield cur
        if isinstance(cur, Element):
            stack.extend(reversed(cur.children))


def iter_elements(node: Element):
    for cur in iter_nodes(node):
        if isinstance(cur, Element):
            yield cur


def _visible_strings(el: Element):
    """Strings a reader sees under ``el``: no comments, and no script or style
    bodies unless ``el`` itself is the script or style element."""
    if el.tag in RAW_TEXT_TAGS:
        return [t.data for t in el.children if isinstance(t, Text) and t.kind == "raw"]
    out = []
    for cur in iter_nodes(el):
        if isinstance(cur, Text) and cur.kind == "text":
            out.append(cur.data)
    return out


def element_text(el: Element, sep: str) -> str:
    """Visible strings of ``el``, each trimmed, empty ones dropped, joined by ``sep``."""
    parts = [s.strip() for s in _visible_strings(el)]
    return sep.join(p for p in parts if p)


def clean_text(root: Element) -> str:
    """Whole-document text without script, style, noscript or comments; every
    tag boundary is a space and white-space runs collapse to one space."""
    parts = []
    stack = list(reversed(root.children))
    while stack:
        cur = stack.pop()
        if isinstance(cur, Element):
            if cur.tag in HIDDEN_TAGS:
                continue
            stack.extend(reversed(cur.children))
        elif cur.kind == "text":
            s = cur.data.strip()
            if s:
                parts.append(s)
    return _WS_RUN.sub(" ", " ".join(parts)).strip()


def first_title(root: Element) -> str:
    """Text of the first ``title`` element, untrimmed; ``''`` without one."""
    for el in iter_elements(root):
        if el.tag == "title":
            return "".join(t.data for t in el.children if isinstance(t, Text) and t.kind != "comment")
    return ""


def heading(root: Element, tags=("h1",), classes=("hero__headline",)) -> str | None:
    """Name from the first element, in document order, with one of ``tags`` or
    ``classes``: its text nodes trimmed and joined with no separator."""
    tagset, classset = set(tags), set(classes)
    for el in iter_elements(root):
        if el.tag in tagset or classset.intersection(el.classes()):
            return element_text(el, "")
    return None


# Profile label patterns: field name and the pattern that finds its text.
LABEL_PATTERNS = (
    ("nickname", "Nickname"),
    ("weight_class", "Weight class|Division"),
    ("record", "Record"),
    ("stance", "Stance"),
    ("reach", "Reach"),
    ("height", "Height"),
    ("dob", "Born|DOB|Date of Birth"),
)


def labels(root: Element, patterns=LABEL_PATTERNS) -> dict:
    """For each pattern, the text of the parent of the first text node (any kind,
    comments and script bodies included) that contains a case-insensitive match."""
    compiled = [(name, re.compile(p, re.IGNORECASE)) for name, p in patterns]
    found = {name: None for name, _ in patterns}
    pending = list(compiled)
    for node in iter_nodes(root):
        if not pending:
            break
        if not isinstance(node, Text):
            continue
        still = []
        for name, rx in pending:
            if rx.search(node.data):
                value = element_text(node.parent, " ")
                found[name] = value or None
            else:
                still.append((name, rx))
        pending = still
    return found


# Country selectors in priority order: ("class", name) or ("attr", name).
COUNTRY_SELECTORS = (("class", "hero__flag-title"), ("class", "field--name-country"), ("attr", "data-country"))


def first_by_selectors(root: Element, selectors=COUNTRY_SELECTORS) -> str | None:
    """Text of the first element matching the first selector that matches at
    all; text nodes trimmed, joined without separator."""
    elements = list(iter_elements(root))
    for kind, name in selectors:
        for el in elements:
            if (kind == "class" and name in el.classes()) or (kind == "attr" and name in el.attrs):
                return element_text(el, "")
    return None


FIGHT_KEYWORDS = ("round", "method", "time")


def table_rows(root: Element, min_cells=5, keywords=FIGHT_KEYWORDS):
    """Cells of every ``tr`` inside a ``table`` that has at least ``min_cells``
    ``td`` descendants and whose lower-cased joined cells contain a keyword."""
    rows = []
    for el in iter_elements(root):
        if el.tag != "tr":
            continue
        anc = el.parent
        while anc is not None and anc.tag != "table":
            anc = anc.parent
        if anc is None:
            continue
        cells = [element_text(td, " ") for td in iter_elements(el) if td.tag == "td"]
        if len(cells) >= min_cells:
            joined = " ".join(cells).lower()
            if any(k in joined for k in keywords):
                rows.append(cells)
    return rows


def fights(root: Element):
    """Fight records from qualifying table rows: cells 0, 2, 3 and 4."""
    return [
        {"opponent": c[0], "method": c[2], "round": c[3], "time": c[4]}
        for c in table_rows(root)
    ]


def profile(root: Element) -> dict:
    """One structured profile; fields are null when nothing matched."""
    out = {"name": heading(root)}
    out.update(labels(root))
    out["country"] = first_by_selectors(root)
    out["fights"] = fights(root)
    return out


def anchors(root: Element):
    """Every ``a`` element that has an ``href``: (href, class list, rel)."""
    out = []
    for el in iter_elements(root):
        if el.tag == "a" and "href" in el.attrs:
            out.append((el.attrs["href"], el.classes(), el.attrs.get("rel")))
    return out


def next_link(root: Element, next_class="pager__item--next", rel="next") -> str | None:
    """href of the first anchor marked as the next page; ``None`` when there is
    none or when its href is empty (an empty href ends paging)."""
    for href, classes, rel_value in anchors(root):
        if next_class in classes or rel_value == rel:
            return href or None
    return None
