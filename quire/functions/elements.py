"""The elements of an HTML page as a tree, read in one pass.

Pages are as crawlers find them: cut off, with unclosed or badly nested elements,
comments, scripts, and attribute values that hold ``>``.  ``Page`` keeps what
selecting needs: the elements by name in document order, each with its parent,
attributes and text nodes.

A condition is a function of an element (``has``), and ``under`` tests the
chain of elements around it, innermost first.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from html import unescape
from html.entities import html5

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

_TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)                 # comment
    |<!\[?[A-Za-z][^>]*>|<\?[^>]*>        # declaration
    |<(/?)([A-Za-z][^\s/>]*+)             # start or end of an element
    ((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s"'>][^\s>]*+))?+)*+)>""",
    re.S | re.X,
)
_ATTRIBUTE = re.compile(r"""([^\s/>][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>][^\s>]*)))?""")
_BARE_VALUE = re.compile(r"""=\s*[^\s"'>]+\Z""")
_ENTITY = re.compile(r"&(#[0-9]+|#[xX][0-9a-fA-F]+|[A-Za-z][A-Za-z0-9]*);")

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
RAW_TEXT = {name: re.compile(rf"</{name}[\s/>]", re.I) for name in ("script", "style")}
# An end tag closes open elements of its own rank or a lower one only.
RANK = {"div": 1, "td": 2, "th": 2, "tr": 3, "tbody": 4, "thead": 4, "tfoot": 4, "table": 5, "body": 6, "html": 7}
# Elements that a new one of this name ends, and those whose inside it never leaves.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
    "a": ({"a"}, {"div", "td", "li", "table"}),
}


def decoded(text: str) -> str:
    """Character references that end in a semicolon replaced; unknown names stay."""
    if "&" not in text:
        return text
    return _ENTITY.sub(lambda m: unescape(m[0]) if m[1][0] == "#" or m[1] + ";" in html5 else m[0], text)


class Element:
    """``at`` numbers the elements of a page in document order; ``texts`` holds borders in the page of its own text nodes."""

    __slots__ = ("_attributes", "at", "ends", "name", "parent", "raw", "starts", "texts")

    def __init__(self, name: str, raw: str, parent: Element | None, at: int, starts: int) -> None:
        self.name, self.raw, self.parent, self.at, self.starts = name, raw, parent, at, starts
        self.ends, self.texts, self._attributes = starts, [], None

    def get(self, attribute: str) -> str | None:
        """Decoded value ('' for an attribute without one), or None."""
        if self._attributes is None:
            self._attributes = {}
            for name, double, single, bare in _ATTRIBUTE.findall(self.raw):
                self._attributes.setdefault(name.lower(), decoded(double or single or bare))
        return self._attributes.get(attribute)

    def under(self, *conditions: Callable[[Element], bool]) -> bool:
        """Whether elements around this one meet the conditions, innermost first."""
        around = self.parent
        for condition in conditions:
            while around is not None and not condition(around):
                around = around.parent
            if around is None:
                return False
            around = around.parent
        return True


def has(name: str | None = None, token: str | None = None, **attributes: str) -> Callable[[Element], bool]:
    """Condition on an element's name, on a ``token`` of its class and on whole attribute values."""

    def meets(element: Element) -> bool:
        if name is not None and element.name != name:
            return False
        if token is not None and token not in (element.get("class") or "").split():
            return False
        return all((element.get(key) or "").strip() == value for key, value in attributes.items())

    return meets


class Page:
    """``named`` lists the elements of each name in document order."""

    def __init__(self, html: str) -> None:
        self.html = html
        self.named: dict[str, list[Element]] = defaultdict(list)
        named, root = self.named, Element("", "", None, 0, 0)
        here, count, done, part = root, 0, 0, True
        for token in _TOKEN.finditer(html):
            start, end = token.span()
            if start < done:
                continue  # inside a script
            if start > done:
                if part or not here.texts:
                    here.texts.append((done, start))
                else:
                    # An end tag without its element parts no text.
                    here.texts[-1] += (done, start)
            part, done = True, end
            slash, name, raw = token.groups()
            if name is None:
                continue
            name = name.lower()
            if slash:
                closed = here if here.name == name else self._closed_by(here, name)
                part = closed is not None
                while part and here is not closed.parent:
                    here.ends, here = start, here.parent
                continue
            if name in ENDS:
                here = self._ended_by(here, name, start)
            count += 1
            element = Element(name, raw, here, count, end)
            named[name].append(element)
            if name in RAW_TEXT:
                stop = RAW_TEXT[name].search(html, end)
                element.ends = done = stop.start() if stop else len(html)
                element.texts.append((end, done))
            elif name not in VOID and not (raw and raw[-1] == "/" and not _BARE_VALUE.search(raw)):
                here = element
        if done < len(html):
            here.texts.append((done, len(html)))
        while here is not root:
            here.ends, here = len(html), here.parent

    @staticmethod
    def _closed_by(here: Element, name: str) -> Element | None:
        rank = RANK.get(name, 0)
        while here.parent is not None and here.name != name:
            if RANK.get(here.name, 0) > rank:
                return None
            here = here.parent
        return here if here.parent is not None else None

    @staticmethod
    def _ended_by(here: Element, name: str, at: int) -> Element:
        names, borders = ENDS[name]
        found = here
        while found.parent is not None and found.name not in borders and found.name not in names:
            found = found.parent
        if found.name not in names:
            return here
        while here is not found.parent:
            here.ends, here = at, here.parent
        return here

    def find(self, name: str, *around: Callable[[Element], bool], token: str | None = None) -> list[Element]:
        """Elements of a name, with a class token if given, under elements that meet ``around`` (innermost first)."""
        return [e for e in self.named.get(name, ()) if (token is None or has(token=token)(e)) and e.under(*around)]

    def inside(self, element: Element) -> str:
        """The page's text between the tags of an element, as served."""
        return self.html[element.starts : element.ends]


def text_of(page: Page, borders: tuple[int, ...]) -> str:
    """A text node, decoded."""
    return decoded("".join(page.html[a:b] for a, b in zip(borders[::2], borders[1::2], strict=True)))


def first_text(page: Page, elements: Iterable[Element]) -> str | None:
    """First text node that is a child of one of the elements."""
    found = min((e.texts[0] for e in elements if e.texts), default=None)
    return None if found is None else text_of(page, found)


def all_text(page: Page, element: Element) -> str:
    """Text of an element and of all elements in it."""
    return decoded(_TOKEN.sub("", page.inside(element)))


def values(elements: Iterable[Element], attribute: str) -> list[str]:
    """Values of an attribute of the elements that have it, without white space around them."""
    return [value.strip() for e in elements if (value := e.get(attribute)) is not None]


def read_pages(html: Column, read: Callable[[Page], dict], schema: str) -> Column:
    """What ``read`` finds on each page, as a struct; null for a null page.  Pages reach Python in Arrow batches."""
    kind = to_arrow_type(StructType.fromDDL(schema))

    def found(pages: pa.Array) -> pa.Array:
        texts = (page.as_py() for page in pages)
        return pa.array([None if text is None else read(Page(text)) for text in texts], kind)

    found.__annotations__ = {"pages": pa.Array, "return": pa.Array}
    # So marked, the optimizer never copies the call into a filter, which would parse every page twice.
    return F.arrow_udf(found, schema).asNondeterministic()(html)
