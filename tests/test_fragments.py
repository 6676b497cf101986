"""Tests for splitting package XML into fragments that can be processed independently."""

import re
import tracemalloc
from itertools import chain, repeat

from hypothesis import given, settings
from hypothesis import strategies as st

from cadastre.functions.xml_documents import iter_document_fragments
from tests.samples import PACKAGE_XML

CDATA_PATTERN = re.compile(r"<!\[CDATA\[(.*?)\]\]>", re.DOTALL)


def split_into_blocks(text, block_size):
    return (
        text[start : start + block_size] for start in range(0, len(text), block_size)
    )


@settings(deadline=None, derandomize=True)
@given(st.integers(1, 60), st.integers(1, 200))
def test_fragments_reassemble_into_document_and_keep_connections_and_scripts_intact(
    block_size, fragment_chars
):
    ((_, all_elements),) = iter_document_fragments([PACKAGE_XML], len(PACKAGE_XML))
    texts, elements_by_fragment = zip(
        *iter_document_fragments(
            split_into_blocks(PACKAGE_XML, block_size), fragment_chars
        )
    )

    assert len(texts) > 1 and "".join(texts) == PACKAGE_XML
    assert [element[:-2] for element in chain(*elements_by_fragment)] == [
        element[:-2] for element in all_elements
    ]
    for elements in elements_by_fragment:
        for element in elements:
            node_id, _, local_name, _, _, object_name, *_, last_descendant_id, _ = (
                element
            )
            if (
                local_name in ("ConnectionManager", "ScriptProject", "File")
                or object_name == "Notify"
            ):
                assert (
                    element == all_elements[node_id]
                    and last_descendant_id <= elements[-1][0]
                )


def test_fragments_are_streamed_with_bounded_memory():
    blocks = chain(
        ["<a>"], repeat('<b ObjectName="x">some text</b>' * 250, 400), ["</a>"]
    )
    tracemalloc.start()
    try:
        count = sum(
            len(elements) for _, elements in iter_document_fragments(blocks, 4096)
        )
        assert (count, tracemalloc.get_traced_memory()[1] < 2**20) == (100_001, True)
    finally:
        tracemalloc.stop()
