"""Tests comparing queries that cannot be expressed in SQL against a single-process reference implementation."""

import re

import pytest
from cadastre.queries import secrets
from tests.brute_force.estate import ExpectedResults
from tests.brute_force.packages import parse, redact
from tests.support import collect_tuples

SECRET_KEY_PATTERN = "password|pwd|token|apikey|secret|api_key"


@pytest.fixture(scope="module")
def expected(estate):
    return ExpectedResults(estate)


def normalize_element(node, clean_value, clean_text):
    """Return a node's tags, attributes, comments and merged text as a nested list, applying the cleaning functions."""
    parts, text_buffer = [], ""
    for child in [*node.childNodes, None]:
        if child is not None and child.nodeType in (
            node.TEXT_NODE,
            node.CDATA_SECTION_NODE,
        ):
            text_buffer += child.data
            continue
        parts.append(clean_text(text_buffer))
        text_buffer = ""
        if child is not None and child.nodeType == node.COMMENT_NODE:
            parts.append(("comment", clean_text(child.data)))
        elif child is not None and child.nodeType == node.ELEMENT_NODE:
            attributes = [
                (name, clean_value(name, value))
                for name, value in child.attributes.items()
            ]
            parts.append(
                (
                    child.tagName,
                    attributes,
                    normalize_element(child, clean_value, clean_text),
                )
            )
    return parts


def test_safe_redaction_changes_only_secrets(spark, estate, expected):
    def redact_text(text):
        return redact(
            re.sub(
                rf'({SECRET_KEY_PATTERN})\s*=\s*"[^"]*"',
                r'\1="***REDACTED***"',
                text,
                flags=re.IGNORECASE | re.ASCII,
            )
        )

    def redact_attribute(name, value):
        return (
            "***REDACTED***"
            if re.search(f"({SECRET_KEY_PATTERN})$", name.lower())
            else redact_text(value)
        )

    results = {
        row[:3]: row[3:]
        for row in collect_tuples(secrets.redact_packages_safely(spark, estate))
    }

    for file in (file for file in expected.packages if file.ids):
        xml, element_count, redacted_count = results.pop(file.key)
        attributes = [
            pair for element in file.ids for pair in element.attributes.items()
        ]
        assert normalize_element(
            parse(xml), lambda _, value: value, str
        ) == normalize_element(parse(file.text), redact_attribute, redact_text)
        assert element_count == len(file.ids)
        assert redacted_count == sum(
            redact_attribute(name, value) != value for name, value in attributes
        )
    assert not results
