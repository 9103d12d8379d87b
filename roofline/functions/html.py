"""A small, forgiving HTML tree over the standard library parser.

Stored crawl pages are parsed inside Spark tasks (``mapInArrow``), so this helper
must be pure Python. Like browser parsers it closes an open ``p`` when a block
element starts and an open ``li`` when the next ``li`` starts, so unclosed tags in
real pages still nest the way the page shows them.
"""

from __future__ import annotations

from html.parser import HTMLParser

VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# Starting any of these closes an open paragraph.
CLOSES_P = frozenset(
    "address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 "
    "header hr li main nav ol p pre section table ul".split()
)


class Node:
    __slots__ = ("tag", "attrs", "children", "parent")

    def __init__(self, tag: str, attrs: dict[str, str], parent: "Node | None"):
        self.tag = tag
        self.attrs = attrs
        self.children: list[Node | str] = []
        self.parent = parent

    # ---- navigation ---------------------------------------------------------
    def classes(self) -> list[str]:
        return (self.attrs.get("class") or "").split()

    def has_class(self, cls: str) -> bool:
        return cls in self.classes()

    def iter(self):
        """All descendant elements in document order."""
        stack = list(reversed([c for c in self.children if isinstance(c, Node)]))
        while stack:
            n = stack.pop()
            yield n
            stack.extend(reversed([c for c in n.children if isinstance(c, Node)]))

    def find(self, tag: str | tuple[str, ...] | None = None, cls: str | None = None) -> "Node | None":
        for n in self.find_all(tag, cls):
            return n
        return None

    def find_all(self, tag: str | tuple[str, ...] | None = None, cls: str | None = None):
        tags = (tag,) if isinstance(tag, str) else tag
        for n in self.iter():
            if (tags is None or n.tag in tags) and (cls is None or n.has_class(cls)):
                yield n

    def child_elements(self, tag: str) -> list["Node"]:
        return [c for c in self.children if isinstance(c, Node) and c.tag == tag]

    def find_parent(self, tag: str) -> "Node | None":
        p = self.parent
        while p is not None and p.tag != tag:
            p = p.parent
        return p

    # ---- text ---------------------------------------------------------------
    def strings(self):
        stack: list[Node | str] = list(reversed(self.children))
        while stack:
            c = stack.pop()
            if isinstance(c, str):
                yield c
            else:
                stack.extend(reversed(c.children))

    def text(self) -> str:
        """Text nodes, each stripped, joined with nothing (empty ones dropped)."""
        return "".join(s.strip() for s in self.strings() if s.strip())

    def raw_text(self) -> str:
        return "".join(self.strings())

    def only_string(self) -> str | None:
        """The element's single text child, descending through single-child elements."""
        n: Node = self
        while len(n.children) == 1:
            c = n.children[0]
            if isinstance(c, str):
                return c
            n = c
        return None


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("#document", {}, None)
        self.stack: list[Node] = [self.root]

    def _close(self, tag: str, stop_at: frozenset[str] = frozenset()) -> None:
        for i in range(len(self.stack) - 1, 0, -1):
            t = self.stack[i].tag
            if t == tag:
                del self.stack[i:]
                return
            if t in stop_at:
                return

    def handle_starttag(self, tag, attrs):
        if tag in CLOSES_P:
            self._close("p", stop_at=frozenset({"div", "li", "td", "th", "body"}))
        if tag == "li":
            self._close("li", stop_at=frozenset({"ul", "ol"}))
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.stack.append(node)

    def handle_startendtag(self, tag, attrs):
        node = Node(tag, {k: (v or "") for k, v in attrs}, self.stack[-1])
        self.stack[-1].children.append(node)

    def handle_endtag(self, tag):
        if tag in VOID:
            return
        self._close(tag)

    def handle_data(self, data):
        self.stack[-1].children.append(data)


def parse(html: str | None) -> Node:
    b = _Builder()
    try:
        b.feed(html or "")
        b.close()
    except Exception:  # a broken page yields whatever was built so far
        pass
    return b.root
