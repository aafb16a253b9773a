"""A small document tree built with Python's ``html.parser``, for tests that check selectors."""

from __future__ import annotations

from html.parser import HTMLParser

VOID = {"br", "img", "meta", "link", "input", "hr", "area", "base", "col", "embed", "source", "wbr"}


class Node:
    def __init__(self, tag, attrs, parent):
        self.tag, self.attrs, self.parent, self.children = tag, dict(attrs), parent, []

    def classes(self):
        return (self.attrs.get("class") or "").split()

    def elements(self):
        return [c for c in self.children if isinstance(c, Node)]

    def walk(self):
        for c in self.children:
            if isinstance(c, Node):
                yield c
                yield from c.walk()

    def texts(self):
        return [c for c in self.children if isinstance(c, str)]

    def all_text(self):
        return "".join(c if isinstance(c, str) else c.all_text() for c in self.children)


class Dom(HTMLParser):
    def __init__(self, html):
        super().__init__(convert_charrefs=True)
        self.root = Node("#root", [], None)
        self.cur = self.root
        self.feed(html)
        # A page cut off inside <script> keeps the rest as the script's text,
        # as browsers and lxml do (html.parser would drop it).
        if self.cdata_elem is not None and self.rawdata:
            self.handle_data(self.rawdata)
            self.rawdata = ""
        self.close()

    def handle_starttag(self, tag, attrs):
        node = Node(tag, attrs, self.cur)
        self.cur.children.append(node)
        if tag not in VOID:
            self.cur = node

    def handle_startendtag(self, tag, attrs):
        self.cur.children.append(Node(tag, attrs, self.cur))

    def handle_endtag(self, tag):
        n = self.cur
        while n is not None and n.tag != tag:
            n = n.parent
        if n is not None and n.parent is not None:
            self.cur = n.parent

    def handle_data(self, data):
        if self.cur.children and isinstance(self.cur.children[-1], str):
            self.cur.children[-1] += data
        else:
            self.cur.children.append(data)


def find(nodes, tag, cls=None, id_=None, href_has=None):
    for n in nodes:
        if n.tag == tag and (cls is None or cls in n.classes()) and (id_ is None or n.attrs.get("id") == id_):
            if href_has is None or href_has in (n.attrs.get("href") or ""):
                yield n


def first_text(nodes):
    for n in nodes:
        for t in n.texts():
            return t
    return None
