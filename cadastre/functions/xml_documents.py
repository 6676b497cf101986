"""Parse package XML into nested columns, so that extraction and rewriting can use Spark expressions.

Spark's ``xpath`` and ``from_xml`` lose prefixes and document order and fail on malformed documents.
These Arrow UDFs use the standard library's parser instead. Each returns null for text that
is not well-formed, uses an undeclared prefix or has a DOCTYPE, which would allow unbounded
entity expansion.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import cache
from xml.parsers import expat

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cadastre.functions.text import ColumnOrName

# Pickle this module by value, so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ELEMENTS_TYPE = """array<struct<
    node_id bigint, parent_id bigint, local_name string, ns_uri string, attributes map<string, string>,
    object_name string, owner_name string, dataflow_id bigint, dataflow_name string,
    last_descendant_id bigint, source_text string>>"""
NODE_SCHEMA = (
    "node_id bigint, parent_id bigint, last_descendant_id bigint, local_name string, ns_uri string, "
    "object_name string, owner_name string, dataflow_name string"
)
TOKENS_TYPE = "array<struct<kind string, name string, value string>>"

# The creation names of data flow tasks, and the elements that hold a script's source file.
DATAFLOW_TASK = re.compile("Pipeline|DataFlow", re.IGNORECASE)
SOURCE_FILE_ELEMENTS = ("SourceCode", "File")

# Extracted as whole subtrees: two elements matched by name, and a task matched by creation name.
CONNECTION_MANAGER, SCRIPT_PROJECT, SCRIPT_TASK = (
    "ConnectionManager",
    "ScriptProject",
    "ScriptTask",
)

# The parser joins namespace, local name and prefix with a character that XML cannot contain.
NAME_SEPARATOR = "\x01"

# Maximum number of documents a task holds as Python objects at a time.
DOCUMENTS_PER_CHUNK = 64


def parse_xml_elements(text: ColumnOrName) -> Column:
    """Parse a document into an array of elements in document order, where ``node_id`` is the array index.

    An element's descendants have the ids after its own, up to ``last_descendant_id``. ``attributes``
    are keyed by qualified name, prefix included. ``owner_name`` is the object name of the nearest ancestor
    that has one, and ``dataflow_id`` identifies the nearest ancestor that is a data flow task.
    ``source_text`` is set only for a script's source files.
    """
    return _apply_xml_udf(_parse_elements, ELEMENTS_TYPE, text)


def count_xml_elements(text: ColumnOrName) -> Column:
    """Count a document's elements. This is also a cheap way to check whether it parses."""
    return _apply_xml_udf(_count_elements, "bigint", text)


def tokenize_xml(text: ColumnOrName) -> Column:
    """Split a document into tokens that can be serialized back to XML.

    Tokens of kind "element" (the opening of a start tag) and "markup" hold XML to be written
    verbatim. Those of kind "attribute", "text", "cdata" and "comment" hold unescaped content.
    Adjacent text and CDATA sections are merged into one token.
    """
    return _apply_xml_udf(_tokenize, TOKENS_TYPE, text)


def is_well_formed(blocks: Iterable[str]) -> bool:
    """Check whether a document of any length parses, streaming its text in blocks."""
    parser = _create_strict_parser()
    try:
        for block in blocks:
            if "\0" in block:
                return False
            parser.Parse(block)
        parser.Parse("", True)
    except expat.ExpatError:
        return False
    return True


def iter_closed_elements(blocks: Iterable[str]) -> Iterator[tuple]:
    """Yield a ``NODE_SCHEMA`` row per element of a well-formed document, once the block that closes it is read."""
    closed_elements: list[tuple] = []
    parser = _create_strict_parser()
    tracker = _ElementTracker()

    def handle_end(_name: str) -> None:
        (
            node_id,
            parent_id,
            local_name,
            namespace,
            _,
            object_name,
            owner,
            _,
            dataflow,
            last_id,
        ) = tracker.leave()
        closed_elements.append(
            (
                node_id,
                parent_id,
                last_id,
                local_name,
                namespace,
                object_name,
                owner,
                dataflow,
            )
        )

    parser.StartElementHandler, parser.EndElementHandler = tracker.enter, handle_end
    for block in blocks:
        parser.Parse(block)
        yield from closed_elements
        closed_elements.clear()
    parser.Parse("", True)
    yield from closed_elements


def iter_document_fragments(
    blocks: Iterable[str], fragment_chars: int
) -> Iterator[tuple[str, list[tuple]]]:
    """Yield a document as text fragments, each paired with the next elements in document order.

    A fragment ends with the first block that takes it beyond ``fragment_chars`` and leaves no connection manager or
    script open. Other elements that are still open have no ``last_descendant_id``. For a malformed document,
    iteration stops early and omits the fragment in which the error is detected.
    """
    collector = _ElementCollector()
    buffered_blocks = []
    buffered_chars = 0
    try:
        for block in blocks:
            if "\0" in block:
                return
            collector.parser.Parse(block)
            buffered_blocks.append(block)
            buffered_chars += len(block)
            if buffered_chars > fragment_chars and collector.can_be_cut():
                yield "".join(buffered_blocks), collector.take()
                buffered_blocks, buffered_chars = [], 0
        collector.parser.Parse("", True)
    except expat.ExpatError:
        return
    yield "".join(buffered_blocks), collector.take()


class _ElementTracker:
    """Assigns ids to elements in document order, keeping only the open elements in memory."""

    def __init__(self) -> None:
        self._count = 0
        self._split_name = cache(_split_name)
        # Stack of open elements: each one's leading fields, and the owner and data flow its children inherit.
        self._open: list[tuple] = [((None,), None, (None, None))]

    def enter(self, name: str, parsed_attributes: dict[str, str]) -> tuple:
        """Push an element and return its leading fields, which are those known before it closes."""
        split_name = self._split_name
        node_id = self._count
        namespace, local_name, _ = split_name(name)
        attributes = {
            split_name(key)[2]: value for key, value in parsed_attributes.items()
        }
        object_name = (
            attributes.get("DTS:ObjectName") or attributes.get("ObjectName") or None
        )
        parent, owner, dataflow = self._open[-1]
        fields = (
            node_id,
            parent[0],
            local_name,
            namespace,
            attributes,
            object_name,
            owner,
            *dataflow,
        )
        if "DTS:CreationName" in attributes and DATAFLOW_TASK.search(
            attributes["DTS:CreationName"]
        ):
            dataflow = node_id, object_name
        self._open.append((fields, object_name or owner, dataflow))
        self._count += 1
        return fields

    def leave(self) -> tuple:
        """Pop the current element and return its ``ELEMENTS_TYPE`` fields, except ``source_text``."""
        return *self._open.pop()[0], self._count - 1

    def open_elements(self) -> list[tuple]:
        """Return the leading fields of the open elements, from the root down."""
        return [fields for fields, _, _ in self._open[1:]]


class _ElementCollector:
    """Buffers the elements read by its ``parser`` as ``ELEMENTS_TYPE`` tuples until ``take`` is called."""

    def __init__(self) -> None:
        tracker = _ElementTracker()
        elements_by_id = {}
        text_chunks = []
        text_starts = []

        def handle_start(name: str, attributes: dict[str, str]) -> None:
            fields = tracker.enter(name, attributes)
            elements_by_id[fields[0]] = *fields, None, None
            text_starts.append(len(text_chunks))

        def handle_end(_name: str) -> None:
            element = tracker.leave()
            text_start = text_starts.pop()
            node_id, _, local_name = element[:3]
            if node_id in elements_by_id:
                source_text = (
                    "".join(text_chunks[text_start:])
                    if local_name in SOURCE_FILE_ELEMENTS
                    else None
                )
                elements_by_id[node_id] = *element, source_text

        self._walk = tracker
        self._gathered = elements_by_id
        self._characters = text_chunks
        self.parser = _create_strict_parser()
        self.parser.buffer_text = True
        self.parser.StartElementHandler, self.parser.EndElementHandler = (
            handle_start,
            handle_end,
        )
        self.parser.CharacterDataHandler = text_chunks.append

    def can_be_cut(self) -> bool:
        return not any(
            local_name in (CONNECTION_MANAGER, *SOURCE_FILE_ELEMENTS)
            or local_name.lower() == SCRIPT_PROJECT.lower()
            or re.search(
                SCRIPT_TASK, attributes.get("DTS:CreationName", ""), re.IGNORECASE
            )
            for _, _, local_name, _, attributes, *_ in self._walk.open_elements()
        )

    def take(self) -> list[tuple]:
        elements = list(self._gathered.values())
        self._gathered.clear()
        self._characters.clear()
        return elements


def _apply_xml_udf(
    parse: Callable[[str], object], result_type: str, text: ColumnOrName
) -> Column:
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def parse_or_null(document: str | None) -> object:
        # The parser would treat NUL characters as a sign of UTF-16 and accept them.
        if document is None or "\0" in document:
            return None
        try:
            return parse(document)
        except expat.ExpatError:
            return None

    def parse_xml(texts: pa.Array) -> pa.Array:
        chunks = (
            texts.slice(start, DOCUMENTS_PER_CHUNK)
            for start in range(0, len(texts) or 1, DOCUMENTS_PER_CHUNK)
        )
        return pa.concat_arrays(
            [
                pa.array(map(parse_or_null, chunk.to_pylist()), arrow_type)
                for chunk in chunks
            ]
        )

    # The UDF is deterministic. Marking it nondeterministic stops Catalyst from copying it into
    # filters, which would parse every document twice.
    return F.arrow_udf(parse_xml, spark_type).asNondeterministic()(text)


def _create_strict_parser() -> expat.XMLParserType:
    def reject_doctype(*_declaration) -> None:
        raise expat.ExpatError("a DOCTYPE is not allowed")

    parser = expat.ParserCreate("utf-8", NAME_SEPARATOR)
    parser.namespace_prefixes = True
    parser.StartDoctypeDeclHandler = reject_doctype
    return parser


def _split_name(name: str) -> tuple[str | None, str, str]:
    """Split an expat name into its namespace, local name and qualified name."""
    if NAME_SEPARATOR not in name:
        return None, name, name
    namespace, local_name, *prefix = name.split(NAME_SEPARATOR)
    return namespace, local_name, ":".join([*prefix, local_name])


def _count_elements(text: str) -> int:
    names: list[str] = []
    parser = _create_strict_parser()
    parser.EndElementHandler = names.append
    parser.Parse(text, True)
    return len(names)


def _parse_elements(text: str) -> list[tuple]:
    collector = _ElementCollector()
    collector.parser.Parse(text, True)
    return collector.take()


def _tokenize(text: str) -> list[tuple[str, str | None, str]]:
    # Validate first, then parse without namespace processing to keep xmlns declarations in place.
    _create_strict_parser().Parse(text, True)
    tokens: list[tuple[str, str | None, str]] = []
    pending_text: list[str] = []
    pending_kind = "text"

    def emit_token(kind: str, value: str, name: str | None = None) -> None:
        nonlocal pending_kind
        if pending_text:
            tokens.append((pending_kind, None, "".join(pending_text)))
            pending_text.clear()
        pending_kind = "text"
        tokens.append((kind, name, value))

    def handle_start(name: str, attributes: dict[str, str]) -> None:
        emit_token("element", f"<{name}")
        for key, value in attributes.items():
            emit_token("attribute", value, key)
        emit_token("markup", ">")

    def handle_cdata_start() -> None:
        nonlocal pending_kind
        pending_kind = "cdata"

    parser = expat.ParserCreate("utf-8")
    parser.StartElementHandler = handle_start
    parser.EndElementHandler = lambda name: emit_token("markup", f"</{name}>")
    parser.CharacterDataHandler = pending_text.append
    parser.StartCdataSectionHandler = handle_cdata_start
    parser.CommentHandler = lambda comment: emit_token("comment", comment)
    parser.ProcessingInstructionHandler = lambda target, data: emit_token(
        "markup", f"<?{target} {data}?>"
    )
    parser.Parse(text, True)
    return tokens
