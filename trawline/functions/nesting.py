"""HTML tree construction, the only parsing step that requires a stack.

Applies the HTML standard's implied end tags, with scripting disabled, and foster-parents misplaced
table content. Unlike in browsers, the content of a `noscript` in the head is not moved out.
"""

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass

from trawline.functions.tokens import decode_references, tokenize


def tag_set(names: str) -> frozenset[str]:
    """Split whitespace-separated tag names into a set."""
    return frozenset(names.split())


# Element categories of the HTML standard.
HEADINGS = tag_set("h1 h2 h3 h4 h5 h6")
_VOID = tag_set(
    "area base br col embed frame head hr img input link meta param source track wbr"
)
_HEAD_CONTENT = tag_set(
    "base head html link meta noframes noscript script style template title"
)
_CELLS = tag_set("td th")
_TABLE_PARTS = _CELLS | tag_set("caption colgroup tbody tfoot thead tr")
_ROW_PARENTS = tag_set("table tbody template tfoot thead")
_TABLE_PARENTS = {"tr": _ROW_PARENTS} | dict.fromkeys(_CELLS, _ROW_PARENTS | {"tr"})
_TABLE_STRUCTURE_TAGS = tag_set("colgroup table tbody tfoot thead tr")
_TABLE_STRUCTURE_CHILDREN = _TABLE_PARTS | tag_set("col form script style template")
_SCOPES = tag_set("applet caption marquee object table td template th")
_CLOSES_P = HEADINGS | tag_set(
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption"
    " figure footer form header hgroup hr li listing main menu nav ol p pre search section"
    " summary table ul xmp"
)
_SPECIAL = _CLOSES_P | _SCOPES | _TABLE_PARTS | tag_set("button noscript select")
_P_SCOPES = _SCOPES | {"button"}
_LIST_SCOPES = _SCOPES | {"ol", "ul"}
_ITEM_SCOPES = _SPECIAL - {"address", "div", "p"}
_TABLE_SCOPES = ("table", "template")

# The context in which a text node appears.
IN_HEAD, IN_BODY, IN_LINK = range(3)


@dataclass(slots=True)
class Element:
    """An HTML element whose children are elements or `(text, context)` tuples."""

    tag: str
    attribute_source: str
    children: list


class TreeBuilder:
    """Parse a page into a tree under `root`, collecting raw attributes and code in `scripts`.

    The stack depths of open elements are indexed by tag. This avoids scanning the stack and keeps
    parsing time linear regardless of nesting depth.
    """

    def __init__(self, html: str) -> None:
        self.root = Element("", "", [])
        self.scripts: list[tuple[str, str]] = []
        self._stack: list[Element | None] = [self.root]
        self._open: dict[str, list[int]] = defaultdict(list)
        # Foster-parented content placed before each open table, keyed by the table's depth.
        self._before_table: dict[int, list] = {}
        self._in_body = self._in_link = self._in_form = False
        for (
            raw_text_tag,
            raw_text_attrs,
            raw_text,
            slash,
            tag,
            raw_attrs,
            text,
        ) in tokenize(html):
            if slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
            elif raw_text_tag:
                self._raw_text(raw_text_tag.lower(), raw_text_attrs, raw_text)
            if text and text.strip("\t\n\f "):
                self._in_body = self._in_body or self._leaves_head()
                self._add_text(self._place(), decode_references(text).replace("\0", ""))
            elif text:
                self._add_text(self._stack[-1].children, text)

    def _leaves_head(self) -> bool:
        return not (self._open["noscript"] or self._open["template"])

    def _place(self) -> list:
        """Return the child list to insert into, applying foster parenting in table structure."""
        if self._stack[-1].tag in _TABLE_STRUCTURE_TAGS:
            depth = self._innermost(_TABLE_SCOPES)
            ancestor = self._stack[depth]
            return (
                self._before_table[depth]
                if ancestor.tag == "table"
                else ancestor.children
            )
        return self._stack[-1].children

    def _add_text(self, nodes: list, text: str) -> None:
        nodes.append(
            (
                text,
                (IN_LINK if self._in_link else IN_BODY) if self._in_body else IN_HEAD,
            )
        )

    def _raw_text(self, tag: str, raw_attrs: str, text: str) -> None:
        self._start(tag, raw_attrs)
        if tag == "script":
            self.scripts.append((raw_attrs, text))
        elif tag != "style":
            text = decode_references(text) if tag in ("title", "textarea") else text
            self._add_text(self._stack[-1].children, text.replace("\0", "\ufffd"))

    def _start(self, tag: str, raw_attrs: str) -> None:
        if not self._in_body and tag not in _HEAD_CONTENT:
            self._in_body = self._leaves_head()
        if tag == "form":
            is_ignored, self._in_form = (
                self._in_form or self._stack[-1].tag in _TABLE_STRUCTURE_TAGS,
                True,
            )
            if is_ignored:
                return
        if tag in _CLOSES_P:
            self._close_implied_by(tag)
        elif tag in _TABLE_PARTS:
            if not self._open["table"]:
                return
            self._close_from(
                self._innermost(_TABLE_PARENTS.get(tag, _TABLE_SCOPES)) + 1
            )
            if tag in _CELLS and self._stack[-1].tag != "tr":
                self._push("tr", "")
        elif tag == "a":
            self._in_link = True
        elif tag in ("html", "body"):
            self.root.children.append(Element(tag, raw_attrs, []))
            return
        self._push(tag, raw_attrs)

    def _close_implied_by(self, tag: str) -> None:
        if tag in ("li", "dd", "dt"):
            self._close(("li",) if tag == "li" else ("dd", "dt"), _ITEM_SCOPES)
        elif tag == "table":
            self._close(("table",), _SCOPES)
        if self._open["p"]:
            self._close(("p",), _P_SCOPES)
        if tag in HEADINGS and self._stack[-1].tag in HEADINGS:
            self._close_from(len(self._stack) - 1)

    def _end(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        if tag == "form":
            self._end_form()
        elif self._stack[-1].tag == tag:
            self._close_from(len(self._stack) - 1)
        elif tag == "br":
            self._start("br", "")
        elif tag == "p":
            if not self._close(("p",), _P_SCOPES):
                self._place().append(Element("p", "", []))
        elif tag in HEADINGS:
            self._close(HEADINGS, _SCOPES)
        elif tag == "li":
            self._close((tag,), _LIST_SCOPES)
        elif tag == "table" or tag in _TABLE_PARTS:
            self._close((tag,), _TABLE_SCOPES)
        elif tag == "template":
            self._close((tag,), ())
        elif self._open[tag]:
            self._close((tag,), _SCOPES if tag in _SPECIAL else _SPECIAL)

    def _end_form(self) -> None:
        """Remove the form from the stack, leaving its open descendants nested inside it."""
        depth, was_in_form, self._in_form = (
            self._innermost(("form",)),
            self._in_form,
            False,
        )
        if was_in_form and depth > self._innermost(_SCOPES):
            while self._stack[-1].tag in ("dd", "dt", "li", "option", "p"):
                self._close_from(len(self._stack) - 1)
            self._stack[self._open["form"].pop()] = None
            self._close_from(len(self._stack))

    def _push(self, tag: str, raw_attrs: str) -> None:
        nodes = (
            self._stack[-1].children
            if tag in _TABLE_STRUCTURE_CHILDREN
            else self._place()
        )
        element = Element(tag, raw_attrs, [])
        depth = len(self._stack)
        if tag == "table":
            self._before_table[depth] = []
            nodes.append(Element("", "", self._before_table[depth]))
        nodes.append(element)
        if tag not in _VOID:
            self._open[tag].append(depth)
            self._stack.append(element)

    def _innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in `tags`, or 0 if there is none."""
        return max(
            [depths[-1] for depths in map(self._open.get, tags) if depths], default=0
        )

    def _close(self, tags: Iterable[str], scopes: Iterable[str]) -> bool:
        """Close the innermost open element in `tags`, unless one in `scopes` is open inside it."""
        depth = self._innermost(tags)
        if (
            not depth
            or depth < len(self._stack) - 1
            and depth < self._innermost(scopes)
        ):
            return False
        self._close_from(depth)
        return True

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth or self._stack[-1] is None:
            if element := self._stack.pop():
                self._open[element.tag].pop()
                if element.tag in _CELLS and not self._open["a"]:
                    self._in_link = False
