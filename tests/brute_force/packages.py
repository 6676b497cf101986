"""Reference artifact and package parsing using whole-file decoding, a DOM and Python regular expressions."""

import base64
import hashlib
import io
import re
import zipfile
import zlib
from dataclasses import dataclass
from functools import cached_property
from xml.dom import minidom
from xml.parsers.expat import ExpatError

WHITESPACE = " \t\r\n\v\f"
REDACTION_RULES = [
    (r'(password|pwd)\s*=\s*[^;"\r\n]+', r"\1=***REDACTED***"),
    (r'(password|pwd)="[^"]*"', r'\1="***REDACTED***"'),
    (r"(token|apikey|secret|api_key)\s*=\s*\S+", r"\1=***REDACTED***"),
]
COMPONENT_CLASS_PATTERNS = {
    "SOURCE": "(OLEDB|ADONET|FlatFile|Excel|ODBC|XML)Source",
    "DESTINATION": "(OLEDB|ADONET|FlatFile|Excel|ODBC|Sql|Recordset)Dest",
    "TRANSFORM": "Lookup|DerivedColumn|ConditionalSplit|Merge|UnionAll|Sort|Aggregate|Pivot|RowCount|DataConversion"
    "|ScriptComp",
}


def normalize_name(text):
    return None if text is None else text.lower().rstrip(" ")


def redact_and_count(text):
    counts = []
    for pattern, replacement in REDACTION_RULES:
        text, count = re.subn(
            pattern, replacement, text, flags=re.IGNORECASE | re.ASCII
        )
        counts.append(count)
    return text, *counts


def redact(text):
    return None if text is None else redact_and_count(text)[0]


def decode(content):
    return content.decode(
        "utf-16" if content[:2] in (b"\xff\xfe", b"\xfe\xff") else "utf-8-sig",
        "replace",
    )


def unzip(archive):
    try:
        with zipfile.ZipFile(io.BytesIO(archive or b"")) as zip_file:
            return {
                name: zip_file.read(name)
                for name in zip_file.namelist()
                if not name.endswith("/")
            }
    except (zipfile.BadZipFile, zlib.error, RuntimeError):
        return None


def parse(text):
    try:
        document = minidom.parseString(text)
    except ExpatError:
        return None
    # NUL is invalid in XML, but the parser interprets it as an indication of UTF-16.
    return None if document.doctype or "\0" in text else document


def get_first_attribute(element, *names):
    return next(filter(None, map(element.getAttribute, names)), None)


def object_name(element):
    return (
        get_first_attribute(element, "DTS:ObjectName", "ObjectName")
        if element
        else None
    )


def iter_ancestors(element):
    while (element := element.parentNode).nodeType == element.ELEMENT_NODE:
        yield element


def owner_name(element):
    return next(filter(None, map(object_name, iter_ancestors(element))), None)


def find_parent_dataflow(element):
    is_dataflow = re.compile("pipeline|dataflow", re.IGNORECASE).search
    return next(
        (
            ancestor
            for ancestor in iter_ancestors(element)
            if is_dataflow(ancestor.getAttribute("DTS:CreationName"))
        ),
        None,
    )


def whole_text(node):
    if node.nodeType in (node.TEXT_NODE, node.CDATA_SECTION_NODE):
        return node.data
    return "".join(map(whole_text, node.childNodes))


def source_code(text):
    stripped = re.sub(f"[{WHITESPACE}]", "", text)
    if re.fullmatch(
        "(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?", stripped
    ):
        decoded = base64.b64decode(stripped).decode("utf-8", "replace")
        if re.search("using|imports|public|class|void|sub |function ", decoded.lower()):
            return decoded
    return text


@dataclass
class File:
    instance_id: int
    origin: str
    path: str
    content: bytes | None

    @property
    def key(self):
        return self.instance_id, self.origin, self.path

    @property
    def is_package(self):
        return self.origin == "legacy" or normalize_name(self.path).endswith(".dtsx")

    @property
    def export_name(self):
        if self.origin == "legacy":
            return (
                self.path.replace("\\", "_").removeprefix("_").strip(WHITESPACE)
                + ".dtsx"
            )
        return self.path.rpartition("\\")[2]

    @cached_property
    def text(self):
        return decode(self.content or b"") or None

    @cached_property
    def fingerprint(self):
        return self.text and hashlib.sha256(redact(self.text).encode()).hexdigest()

    @cached_property
    def ids(self):
        """Map each XML element to its document-order ID. Empty unless the file is a parseable package."""
        document = parse(self.text) if self.text and self.is_package else None
        elements = document.getElementsByTagName("*") if document else []
        return {element: node_id for node_id, element in enumerate(elements)}

    def nodes(self):
        for element, node_id in self.ids.items():
            subtree_end = node_id + len(element.getElementsByTagName("*"))
            names = (
                object_name(element),
                owner_name(element),
                object_name(find_parent_dataflow(element)),
            )
            yield node_id, self.ids.get(
                element.parentNode
            ), subtree_end, element.localName, element.namespaceURI, *names, True
        if not self.ids:
            yield -1, *[None] * 7, False

    def connections(self):
        managers = [
            element for element in self.ids if element.localName == "ConnectionManager"
        ]
        for manager in [
            node
            for node in managers
            if (node.namespaceURI or "").endswith("/SqlServer/Dts")
        ] or managers:
            object_data = [
                child for child in manager.childNodes if child.localName == "ObjectData"
            ][:1]
            attributes = [
                attr
                for node in object_data
                for descendant in node.getElementsByTagName("*")
                for attr in descendant.attributes.items()
            ]
            connection_string, server, database = (
                next(
                    (
                        value
                        for name, value in attributes
                        if name.lower().endswith(suffix)
                    ),
                    None,
                )
                for suffix in ("connectionstring", "servername", "initialcatalog")
            )
            yield self.ids[manager], object_name(manager), redact(
                connection_string
            ), server, database

    def embedded_sql(self):
        for element, node_id in self.ids.items():
            statement = (
                get_first_attribute(
                    element, "SQLTask:SqlStatementSource", "SqlStatementSource"
                )
                or ""
            )
            if statement.strip(WHITESPACE):
                yield node_id, "SqlStatementSource", owner_name(element), redact(
                    statement.strip(WHITESPACE)
                )
            for name in ("OpenRowset", "SqlCommand", "TableOrViewName"):
                if len(value := element.getAttribute(name).strip(WHITESPACE)) > 5:
                    yield node_id, name, owner_name(element), redact(value)

    def cdata_sql(self):
        blocks = (
            re.findall(r"<!\[CDATA\[(.*?)\]\]>", self.text, re.DOTALL)
            if self.ids
            else []
        )
        sql_keywords = {
            "select",
            "insert",
            "update",
            "delete",
            "exec",
            "create",
            "alter",
            "merge",
            "truncate",
        }
        blocks = [
            block.strip(WHITESPACE)
            for block in blocks
            if sql_keywords & set(re.findall(r"\w+", block.lower()))
        ]
        return enumerate(redact(block) for block in blocks if len(block) > 20)

    def scripts(self):
        rows = []
        for element in self.ids:
            is_script_task = (
                "scripttask" in element.getAttribute("DTS:CreationName").lower()
            )
            if is_script_task or element.localName.lower() == "scriptproject":
                name = (
                    get_first_attribute(element, "DTS:ObjectName")
                    or f"ScriptTask_{len(rows)}"
                )
                for file in element.getElementsByTagName("*"):
                    if (
                        file.localName in ("SourceCode", "File")
                        and len(text := whole_text(file).strip(WHITESPACE)) > 10
                    ):
                        rows.append(
                            (
                                len(rows),
                                name,
                                get_first_attribute(file, "FileName", "Name"),
                                redact(source_code(text)),
                            )
                        )
        return rows

    def components(self):
        for element, node_id in self.ids.items():
            creation_name = (
                get_first_attribute(element, "DTS:CreationName", "CreationName") or ""
            )
            classes = [
                name
                for name, pattern in COMPONENT_CLASS_PATTERNS.items()
                if re.search(pattern, creation_name, re.IGNORECASE)
            ]
            if classes and object_name(element):
                rowset, table, command, connection = (
                    get_first_attribute(element, name)
                    for name in (
                        "OpenRowset",
                        "TableOrViewName",
                        "SqlCommand",
                        "ConnectionName",
                    )
                )
                names = object_name(element), object_name(find_parent_dataflow(element))
                yield node_id, classes[0], *names, rowset, table, redact(
                    command
                ), connection

    def documents(self):
        """Yield (kind, file name, entries) for each document generated from the package."""
        if self.ids:
            stem = self.export_name.rpartition(".")[0]
            yield "connections", f"{stem}_connections.txt", list(self.connections())
            yield "sql", f"{stem}_sql_tasks.sql", [
                *self.embedded_sql(),
                *self.cdata_sql(),
            ]
            if entries := self.scripts():
                yield "scripts", f"{stem}_script_tasks.txt", entries
            if entries := list(self.components()):
                yield "dataflows", f"{stem}_dataflows.txt", entries

    def table_pairs(self):
        elements, endpoints = list(self.ids), []
        for node_id, kind, _, _, rowset, table, _, connection in self.components():
            name = (
                re.sub(r"[\[\]]", "", rowset or table or "").strip(WHITESPACE).lower()
            )
            location = next(
                (
                    row[3:]
                    for row in self.connections()
                    if connection and row[1] == connection
                ),
                (None, None),
            )
            if name and (dataflow := find_parent_dataflow(elements[node_id])):
                endpoints.append(
                    (
                        dataflow,
                        kind,
                        (
                            *(normalize_name(part) or "" for part in location),
                            name if "." in name else f"dbo.{name}",
                        ),
                    )
                )
        return {
            source + target
            for dataflow, kind, source in endpoints
            for other_dataflow, other_kind, target in endpoints
            if (kind, other_kind) == ("SOURCE", "DESTINATION")
            and dataflow is other_dataflow
        }
