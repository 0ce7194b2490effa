"""A small HTML element tree and selector matcher, used inside Arrow-batched tasks.

Captured retailer pages are ordinary, often malformed HTML, which Spark's XPath
functions reject. Extraction therefore runs per body in Python: the standard
library tokenizer (``html.parser``) feeds a tree builder with forgiving rules,
and a handful of CSS-like selectors pick records and fields out of the tree.

Tree rules: void elements never take children; an end tag closes the most recent
open element of that name and everything opened after it; an end tag with no
open element of that name is ignored; whatever is open at the end stays open.
Comments are dropped. Character references are decoded.

Selector syntax (one compound selector per step)::

    tag            any element with that tag name ("*" for any)
    tag.c          class attribute has the token c
    tag#i          id attribute equals i
    tag[a="v"]     attribute a equals v exactly (tag[class="x y"] compares the whole value)
    tag[a]         attribute a is present
"""

from __future__ import annotations

import re
from html import unescape
from html.parser import HTMLParser

# Elements that never have content, per the HTML standard.
VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input keygen link meta param source track wbr".split()
)


class Element:
    __slots__ = ("tag", "attrs", "children")

    def __init__(self, tag: str, attrs: dict):
        self.tag = tag
        self.attrs = attrs
        self.children: list = []

    def get(self, name: str):
        return self.attrs.get(name)

    def classes(self) -> list[str]:
        value = self.attrs.get("class")
        return value.split() if value else []


def _attr_dict(attrs) -> dict:
    out: dict = {}
    for key, value in attrs:
        if key not in out:
            out[key] = "" if value is None else value
    return out


class _Markup(HTMLParser):
    """The tokenizer with two rules of HTML that the standard library lacks.

    ``<![`` opens a comment that ends at the next ``>``, whatever follows, and a slash
    at the end of a start tag means nothing.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)

    def parse_marked_section(self, i, report=1):
        end = self.rawdata.find(">", i + 3)
        return end + 1 if end >= 0 else -1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag in self.CDATA_CONTENT_ELEMENTS:
            self.set_cdata_mode(tag)


class _TreeBuilder(_Markup):
    def __init__(self):
        super().__init__()
        self.root = Element("#document", {})
        self.stack = [self.root]

    def handle_starttag(self, tag, attrs):
        element = Element(tag, _attr_dict(attrs))
        self.stack[-1].children.append(element)
        if tag not in VOID_ELEMENTS:
            self.stack.append(element)

    def handle_endtag(self, tag):
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].tag == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        if data:
            self.stack[-1].children.append(data)


# Markup that every HTML tokenizer reads alike: text, plain tags and comments.
_PLAIN = re.compile(
    r"""([^<]+)
        |<([a-z][a-z0-9]*)((?:[ ][a-z][a-z0-9-]*="[^"&]*")*)>
        |</([a-z][a-z0-9]*)>
        |<!(?:DOCTYPE[ ]html|doctype[ ]html|--[ ][^<>-]*--)>""", re.X)
_ATTRIBUTE = re.compile(r' ([a-z][a-z0-9-]*)="([^"]*)"')
# The content and end tag of a script or style sheet that holds nothing that could end it elsewhere.
_RAW = re.compile(r"([^<]*+(?:<(?!/?script|/?style|!--)[^<]*+)*+)</(script|style)>", re.I)
# Elements whose content some tokenizers do not read as markup.
_SPECIAL = frozenset("iframe math noembed noframes noscript plaintext svg textarea title xmp".split())


def _parse_plain(markup: str) -> Element | None:
    """The tree of a document that has only plain markup, several times faster; None for any other."""
    builder = _TreeBuilder.__new__(_TreeBuilder)
    builder.root = root = Element("#document", {})
    builder.stack = stack = [root]
    place, end, special = 0, len(markup), None
    match = _PLAIN.match
    while place < end:
        found = match(markup, place)
        if found is None:
            return None
        place = found.end()
        kind = found.lastindex
        if kind == 1:
            text = found[1]
            stack[-1].children.append(unescape(text) if "&" in text else text)
        elif kind == 4:
            tag = found[4]
            if special not in (None, tag):
                return None
            special = None
            if stack[-1].tag == tag:
                stack.pop()
            else:
                builder.handle_endtag(tag)
        elif kind:
            if special:
                return None
            tag, attributes = found[2], found[3]
            # Of a repeated attribute the first counts.
            element = Element(tag, dict(reversed(_ATTRIBUTE.findall(attributes))) if attributes else {})
            stack[-1].children.append(element)
            if tag in VOID_ELEMENTS:
                continue
            stack.append(element)
            if tag in _SPECIAL:
                special = tag
            elif tag in ("script", "style"):
                raw = _RAW.match(markup, place)
                if raw is None or raw[2] != tag:
                    return None
                if raw[1]:
                    element.children.append(raw[1])
                stack.pop()
                place = raw.end()
        elif special:
            return None
    return None if special else root


def parse(markup: str | None) -> Element:
    """Build the element tree of a document; never raises on bad markup."""
    plain = _parse_plain(markup) if markup else None
    if plain is not None:
        return plain
    builder = _TreeBuilder()
    if markup:
        builder.feed(markup)
        builder.close()
    return builder.root


def text(element: Element | None) -> str | None:
    """All descendant character data, joined with no separator and not trimmed."""
    if element is None:
        return None
    parts: list[str] = []
    stack = [element]
    while stack:
        node = stack.pop()
        if isinstance(node, str):
            parts.append(node)
        else:
            stack.extend(reversed(node.children))
    return "".join(parts)


_STEP = re.compile(
    r"""(?P<tag>[\w*-]+)?
        (?P<quals>(?:\.[\w-]+|\#[\w-]+|\[[\w-]+(?:=(?:"[^"]*"|'[^']*'|[^\]]*))?\])*)$""",
    re.X,
)
_QUAL = re.compile(r"""\.([\w-]+)|\#([\w-]+)|\[([\w-]+)(=(?:"[^"]*"|'[^']*'|[^\]]*))?\]""")


class Selector:
    """One compound selector: a tag name plus class, id and attribute tests."""

    __slots__ = ("tag", "classes", "tests", "source")

    def __init__(self, source: str):
        m = _STEP.match(source.strip())
        if not m:
            raise ValueError(f"unsupported selector: {source!r}")
        self.source = source
        tag = m.group("tag") or "*"
        self.tag = None if tag == "*" else tag.lower()
        self.classes: list[str] = []
        self.tests: list[tuple[str, str | None]] = []
        for cls, ident, attr, value in _QUAL.findall(m.group("quals") or ""):
            if cls:
                self.classes.append(cls)
            elif ident:
                self.tests.append(("id", ident))
            elif value:
                value = value[1:]
                if value[:1] in ("'", '"'):
                    value = value[1:-1]
                self.tests.append((attr.lower(), value))
            else:
                self.tests.append((attr.lower(), None))

    def matches(self, element: Element) -> bool:
        if self.tag is not None and element.tag != self.tag:
            return False
        if self.classes:
            have = element.classes()
            if any(c not in have for c in self.classes):
                return False
        for name, value in self.tests:
            actual = element.attrs.get(name)
            if actual is None or (value is not None and actual != value):
                return False
        return True


_SELECTORS: dict[str, Selector] = {}


def selector(source: str) -> Selector:
    found = _SELECTORS.get(source)
    if found is None:
        found = _SELECTORS[source] = Selector(source)
    return found


def iter_descendants(element: Element):
    """Descendant elements in document order."""
    stack = [node for node in reversed(element.children) if type(node) is not str]
    while stack:
        node = stack.pop()
        yield node
        if node.children:
            stack += [child for child in reversed(node.children) if type(child) is not str]


def find(element: Element | None, sel: str) -> Element | None:
    if element is None:
        return None
    s = selector(sel)
    for node in iter_descendants(element):
        if (s.tag is None or node.tag == s.tag) and s.matches(node):
            return node
    return None


def find_all(element: Element | None, sel: str) -> list[Element]:
    if element is None:
        return []
    s = selector(sel)
    return [node for node in iter_descendants(element) if (s.tag is None or node.tag == s.tag) and s.matches(node)]


def child_elements(element: Element | None, sel: str) -> list[Element]:
    if element is None:
        return []
    s = selector(sel)
    return [node for node in element.children if isinstance(node, Element) and s.matches(node)]


def find_path(element: Element | None, path) -> Element | None:
    """Follow a chain of selectors, taking the first match inside the previous one."""
    for sel in path:
        element = find(element, sel)
        if element is None:
            return None
    return element


def link_records(markup: str | None) -> list[tuple[int, str | None, str]]:
    """Every start tag ``a`` with an ``href``: (position, href, text).

    Works on the token stream, not the tree: the text of a link is all character
    data after its start tag up to the next ``</a>`` or the end of the document.
    Contents of ``script`` and ``style`` count as text; comments do not.
    """
    out: list[list] = []
    open_links: list[list] = []

    class _Links(_Markup):
        def handle_starttag(self, tag, attrs):
            if tag != "a":
                return
            href = None
            has_href = False
            for key, value in attrs:
                if key == "href":
                    href, has_href = value or "", True
                    break
            if has_href:
                record = [len(out) + 1, href, []]
                out.append(record)
                open_links.append(record)

        def handle_endtag(self, tag):
            if tag == "a":
                open_links.clear()

        def handle_data(self, data):
            for record in open_links:
                record[2].append(data)

    parser = _Links()
    if markup:
        parser.feed(markup)
        parser.close()
    return [(pos, href, "".join(parts)) for pos, href, parts in out]
