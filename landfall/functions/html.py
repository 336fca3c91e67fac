"""A minimal HTML tree for reading infobox cells out of encyclopedia pages.

Built on the standard library's ``html.parser`` with the usual lenient tree
rules: void elements never take children, an end tag closes the nearest
open element of that name (and everything opened inside it), and a stray
end tag is ignored. No implicit closing of ``<p>``/``<tr>``/``<td>`` takes
place. Only what the page reader needs is offered: class-token lookups,
document order, parents, siblings and text.
"""

from __future__ import annotations

from html.parser import HTMLParser

# Elements that never hold content.
VOID_ELEMENTS = {
    "area", "base", "br", "col", "embed", "hr", "img", "input", "keygen", "link", "menuitem", "meta",
    "param", "source", "track", "wbr", "basefont", "bgsound", "command", "frame", "image", "isindex",
    "nextid", "spacer",
}
# Elements whose text is not page text.
NON_TEXT_ELEMENTS = {"script", "style", "template"}


class Text:
    __slots__ = ("value", "parent")

    def __init__(self, value: str, parent: "Element"):
        self.value = value
        self.parent = parent


class Element:
    __slots__ = ("name", "classes", "children", "parent")

    def __init__(self, name: str, classes: list[str], parent: "Element | None"):
        self.name = name
        self.classes = classes
        self.children: list[Element | Text] = []
        self.parent = parent

    def has_class(self, token: str) -> bool:
        return token in self.classes

    def iter(self):
        """Descendants in document order (elements and texts, self excluded)."""
        stack = list(reversed(self.children))
        while stack:
            node = stack.pop()
            yield node
            if isinstance(node, Element):
                stack.extend(reversed(node.children))

    def find(self, name: str, cls: str | None = None) -> "Element | None":
        for node in self.iter():
            if isinstance(node, Element) and node.name == name and (cls is None or node.has_class(cls)):
                return node
        return None

    def find_all(self, name: str, cls: str | None = None) -> list["Element"]:
        return [
            n for n in self.iter() if isinstance(n, Element) and n.name == name and (cls is None or n.has_class(cls))
        ]

    def texts(self) -> list[str]:
        out = []
        for node in self.iter():
            if isinstance(node, Text) and not in_non_text(node):
                out.append(node.value)
        return out

    def text(self) -> str:
        """All text below, concatenated as is."""
        return "".join(self.texts())

    def stripped_text(self) -> str:
        """Each text piece stripped of white space, empty pieces dropped, joined with nothing."""
        return "".join(t.strip() for t in self.texts() if t.strip())

    def only_string(self) -> str | None:
        """The text of an element whose single child is a text (or an element with a single text)."""
        node: Element = self
        while len(node.children) == 1:
            child = node.children[0]
            if isinstance(child, Text):
                return child.value
            node = child
        return None

    def next_sibling(self, name: str, cls: str | None = None) -> "Element | None":
        if self.parent is None:
            return None
        siblings = self.parent.children
        for node in siblings[siblings.index(self) + 1 :]:
            if isinstance(node, Element) and node.name == name and (cls is None or node.has_class(cls)):
                return node
        return None

    def ancestor(self, name: str) -> "Element | None":
        node = self.parent
        while node is not None:
            if node.name == name:
                return node
            node = node.parent
        return None


def in_non_text(node: Text) -> bool:
    """Whether a text sits inside script, style or template (not page text)."""
    parent = node.parent
    while parent is not None:
        if parent.name in NON_TEXT_ELEMENTS:
            return True
        parent = parent.parent
    return False


class _Builder(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Element("[document]", [], None)
        self.stack = [self.root]
        self.pending: list[str] = []

    def _flush(self) -> None:
        if self.pending:
            top = self.stack[-1]
            top.children.append(Text("".join(self.pending), top))
            self.pending = []

    def _element(self, tag: str, attrs) -> Element:
        classes: list[str] = []
        for key, value in attrs:
            if key == "class" and value:
                classes = value.split()
        top = self.stack[-1]
        el = Element(tag, classes, top)
        top.children.append(el)
        return el

    def handle_starttag(self, tag, attrs):
        self._flush()
        el = self._element(tag, attrs)
        if tag not in VOID_ELEMENTS:
            self.stack.append(el)

    def handle_startendtag(self, tag, attrs):
        self._flush()
        self._element(tag, attrs)

    def handle_endtag(self, tag):
        self._flush()
        for i in range(len(self.stack) - 1, 0, -1):
            if self.stack[i].name == tag:
                del self.stack[i:]
                return

    def handle_data(self, data):
        self.pending.append(data)

    def close(self):
        super().close()
        self._flush()


def parse(html: str) -> Element:
    """The document tree of ``html`` (never raises on malformed markup)."""
    builder = _Builder()
    builder.feed(html)
    builder.close()
    return builder.root


def document_order(root: Element) -> list:
    return list(root.iter())
