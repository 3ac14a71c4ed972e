"""Extract text from the `blocks` of a parsed page.

Each element stores the range of blocks it spans, so a selection such as "inside an article but
outside its navigation" is a set difference of block indices.
"""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    col,
    flatten,
    get,
    greatest,
    length,
    lit,
    replace,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from trawline.functions.arrays import bind, make_struct
from trawline.functions.markup import Needs
from trawline.functions.selectors import select_all
from trawline.settings import SelectorSettings


def content_needs(selectors: SelectorSettings) -> Needs:
    """Return the parsed fields and selectors required by this module's expressions."""
    return Needs(
        ["blocks"], (*selectors.content, *selectors.boilerplate, *selectors.asides)
    )


def body_text() -> Column:
    """Return all visible text as a single line."""
    return array_join(col("blocks.text"), " ")


def scoped_blocks(selectors: SelectorSettings) -> Column:
    """Return the text of each block inside a content container, excluding boilerplate."""
    positions = array_except(
        _blocks_inside(selectors.content), _blocks_inside(selectors.boilerplate)
    )
    return _texts_at(positions)


@cache
def main_content(selectors: SelectorSettings) -> Column:
    """Return a struct of the page's main `content` (one block per line) and a `scoped` flag.

    If content containers hold any text, use it and set `scoped`. Otherwise, keep the blocks with
    a link density of at most one third (Kohlschütter, Fankhauser and Nejdl, WSDM 2010).
    """

    def build_result(positions: Column, scoped: bool) -> Column:
        content = array_join(_texts_at(positions), "\n")
        return make_struct(content=content, scoped=lit(scoped))

    def select_content(excluded: Column) -> Column:
        prose = array_except(
            array_compact(transform("blocks", _pos_if_prose)), excluded
        )
        return bind(
            array_except(_blocks_inside(selectors.content), excluded),
            lambda in_scope: when(
                size(in_scope) > 0, build_result(in_scope, True)
            ).otherwise(build_result(prose, False)),
        )

    return bind(
        _blocks_inside((*selectors.boilerplate, *selectors.asides)), select_content
    )


def _blocks_inside(selectors: Sequence[str]) -> Column:
    """Return the distinct block indices spanned by the selected elements, which may be nested.

    Sorting the start and end indices independently preserves the set of covered blocks, and each
    range then only needs to be checked for overlap against the end of the previous one.
    """

    def expand_ranges(bounds: Column) -> Column:
        def expand_without_overlap(end: Column, i: Column) -> Column:
            start = greatest(bounds["starts"][i], get(bounds["ends"], i - 1))
            return when(end > start, sequence(start, end - 1)).otherwise(array())

        return flatten(transform(bounds["ends"], expand_without_overlap))

    def get_sorted_bounds(elements: Column) -> Column:
        starts, ends = (
            sort_array(elements[name]) for name in ("first_block", "end_block")
        )
        return make_struct(starts=starts, ends=ends)

    return bind(bind(select_all(*selectors), get_sorted_bounds), expand_ranges)


def _pos_if_prose(block: Column, pos: Column) -> Column:
    non_space_chars = length(replace(block["text"], lit(" ")))
    return when(block["link_chars"] * 3 <= non_space_chars, pos)


def _texts_at(positions: Column) -> Column:
    return transform(positions, lambda pos: col("blocks")[pos]["text"])
