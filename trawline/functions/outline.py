"""Flatten an HTML tree into lists for downstream Spark expressions to interpret."""

import re
from collections.abc import Callable

from trawline.functions.nesting import (
    HEADINGS,
    IN_HEAD,
    IN_LINK,
    Element,
    TreeBuilder,
    tag_set,
)
from trawline.functions.text import WHITE_SPACE

# Elements that delimit text blocks, and elements whose text is not rendered.
_BLOCK_TAGS = HEADINGS | tag_set(
    "address article aside blockquote dd div dl dt figure footer form header li main nav ol"
    " p pre section table td th tr ul"
)
_HIDDEN_TAGS = tag_set("noscript template")

_WORD = re.compile(f"[^{WHITE_SPACE}]+")
_SEPARATOR_CONTROLS = "\x1c\x1d\x1e\x1f"

ElementPredicate = Callable[[str, str], object]


class Outline:
    """A page flattened into lists in document order, with elements filtered by `predicate`."""

    def __init__(
        self, html: str, predicate: ElementPredicate = lambda tag, attrs: True
    ) -> None:
        tree = TreeBuilder(html)
        # Each element's tag and raw attributes, followed by its text and block index ranges.
        self.elements: list[list] = []
        # Text nodes. Only the first of any consecutive blank nodes is kept.
        self.texts: list[str] = []
        # Visible text blocks, each with its link character count.
        self.blocks: list[tuple[str, int]] = []
        self.scripts = tree.scripts

        # Each path is a linked list of the form (block tag, parent block's path).
        self._paths: list[tuple] = []
        self._run: list[tuple[str, int]] = []
        # str.split is much faster, but also splits on four non-whitespace control characters.
        self._words = (
            _WORD.findall if any(c in html for c in _SEPARATOR_CONTROLS) else str.split
        )
        self._walk(tree.root, predicate)
        for record in self.elements:
            if record[0] in ("html", "body"):
                record[3], record[5] = len(self.texts), len(self.blocks)

    def ancestors(self) -> list[list[str]]:
        """Return the tags of each block's enclosing block elements, from `body` inward."""
        return list(map(_path_to_tags, self._paths))

    def _walk(self, root: Element, predicate: ElementPredicate) -> None:
        texts = self.texts
        blocks = self.blocks
        prev_is_blank = False
        stack = [(iter(root.children), ("body", None), True, None)]
        while stack:
            children, path, is_block, record = stack[-1]
            for child in children:
                if type(child) is tuple:
                    is_blank = not child[0].strip(WHITE_SPACE)
                    if child[0] and not (is_blank and prev_is_blank):
                        texts.append(child[0])
                        prev_is_blank = is_blank
                    if path and child[1] != IN_HEAD and (self._run or not is_blank):
                        self._run.append(child)
                else:
                    stack.append(self._enter(child, path, predicate))
                    break
            else:
                stack.pop()
                if is_block and self._run:
                    self._end_block(path)
                if record:
                    record[3], record[5] = len(texts), (
                        len(blocks) if is_block else record[4]
                    )

    def _enter(
        self, element: Element, path: tuple | None, predicate: ElementPredicate
    ) -> tuple:
        """Visit an element and return its traversal stack frame. Hidden elements have no path."""
        tag, record = element.tag, None
        if is_block := path and tag in _BLOCK_TAGS:
            if self._run:
                self._end_block(path)
            path = (tag, path)
        elif tag in _HIDDEN_TAGS:
            path = None
        elif tag == "br" and path and self._run:
            self._run.append((" ", None))
        if tag and predicate(tag, element.attribute_source):
            record = [
                tag,
                element.attribute_source,
                len(self.texts),
                0,
                len(self.blocks),
                0,
            ]
            self.elements.append(record)
        return iter(element.children), path, is_block, record

    def _end_block(self, path: tuple) -> None:
        words = self._words("".join([text for text, _ in self._run]))
        link_text = "".join([text for text, context in self._run if context == IN_LINK])
        self.blocks.append(
            (" ".join(words), len("".join(self._words(link_text))) if link_text else 0)
        )
        self._paths.append(path)
        self._run = []


def _path_to_tags(path: tuple | None) -> list[str]:
    tags = []
    while path:
        tag, path = path
        tags.append(tag)
    return tags[::-1]
