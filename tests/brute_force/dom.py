"""A DOM tree built with the standard library's HTML parser, plus traversal helpers."""

import json
from dataclasses import dataclass, field
from functools import cache
from html.parser import HTMLParser

VOID_TAGS = set(
    "area base br col embed hr img input link meta source track wbr".split()
)
BLOCK_TAGS = set(
    "address article aside blockquote dd div dl dt figure footer form h1 h2 h3 h4 h5 h6 header li"
    " main nav ol p pre section table td th tr ul".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}


@dataclass(eq=False)
class Element:
    tag: str
    attrs: dict
    children: list = field(default_factory=list)

    def get(self, name):
        return self.attrs.get(name)

    def find(self, *tags, **attrs):
        matches = []
        for child in self.children:
            if isinstance(child, Element):
                if (
                    not tags or child.tag in tags
                ) and attrs.items() <= child.attrs.items():
                    matches.append(child)
                matches += child.find(*tags, **attrs)
        return matches

    def pieces(self):
        if self.tag in ("script", "style"):
            return []
        return [
            fragment
            for child in self.children
            for fragment in (child.pieces() if isinstance(child, Element) else [child])
        ]

    def text(self):
        return "".join(self.pieces())

    def joined_text(self):
        return " ".join(
            fragment.strip() for fragment in self.pieces() if fragment.strip()
        )


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.stack = [Element("#root", {})]

    def end(self, tags, boundary_tags=()):
        for depth in range(len(self.stack) - 1, 0, -1):
            if self.stack[depth].tag in tags:
                del self.stack[depth:]
                return True
            if self.stack[depth].tag in boundary_tags:
                break
        return False

    def handle_starttag(self, tag, attrs):
        self.end(*IMPLIED_END_TAGS.get(tag, [()]))
        if tag in BLOCK_TAGS:
            self.end({"p"}, {"table"})
        element = Element(tag, {name: value or "" for name, value in reversed(attrs)})
        self.stack[-1].children.append(element)
        if tag not in VOID_TAGS:
            self.stack.append(element)

    handle_startendtag = handle_starttag

    def handle_endtag(self, tag):
        if not self.end({tag}, () if tag in BLOCK_TAGS else BLOCK_TAGS) and tag == "p":
            self.stack[-1].children.append(Element("p", {}))

    def handle_comment(self, data):
        self.stack[-1].children.append(Element("#comment", {}))

    def handle_data(self, data):
        children = self.stack[-1].children
        if children and isinstance(children[-1], str):
            data = children.pop() + data
        children.append(data.replace("\0", ""))


@cache
def parse(html):
    builder = _TreeBuilder()
    builder.feed((html or "").replace("\r\n", "\n").replace("\r", "\n"))
    unparsed = builder.rawdata
    if builder.cdata_elem:
        builder.handle_data(unparsed)
    elif unparsed in ("<", "</") or not unparsed.startswith("<"):
        builder.close()
    return builder.stack[0]


@dataclass
class Block:
    text: str
    link_chars: int
    ancestors: list


@cache
def blocks(html):
    text_blocks, buffer = [], []

    def flush(ancestors):
        if text := " ".join("".join(fragment for fragment, _ in buffer).split()):
            link_text = "".join(
                "".join(fragment.split()) for fragment, in_link in buffer if in_link
            )
            text_blocks.append(Block(text, len(link_text), ancestors))
        buffer.clear()

    def walk(element, ancestors, in_link):
        for child in element.children:
            if isinstance(child, str):
                buffer.append((child, in_link))
            elif child.tag == "br":
                buffer.append((" ", False))
            elif child.tag in BLOCK_TAGS:
                flush(ancestors)
                walk(child, [*ancestors, child], in_link)
                flush([*ancestors, child])
            elif child.tag not in ("script", "style", "noscript", "title"):
                walk(child, ancestors, in_link or child.tag == "a")

    walk(parse(html), [], False)
    flush([])
    return text_blocks


def jsonld(html):
    items = []
    for script in parse(html).find("script", type="application/ld+json"):
        try:
            value = json.loads("".join(script.children))
        except ValueError:
            continue
        items += [
            v
            for v in (value if isinstance(value, list) else [value])
            if isinstance(v, dict)
        ]
    return items
