"""Tests for resolving GRANT and DENY permissions through roles and schemas, using synthetic users."""

from cadastre.operators.catalog.access import effective_permissions
from cadastre.operators.catalog.scope import Catalog
from tests import samples
from tests.support import assert_rows, snapshot

CLERK, TEAM, OWNERS, PUBLIC = 5, 63, 16384, 0


def test_deny_at_any_level_overrides_grants(spark):
    permissions = [
        (OWNERS, "SELECT", "GRANT", "SCHEMA", samples.STAGING),
        *[
            (
                CLERK,
                "insert ",
                "grant_with_grant_option",
                "object_or_column",
                samples.RAW,
            )
        ]
        * 2,
        (TEAM, "INSERT", "DENY", "SCHEMA", samples.STAGING),
        (PUBLIC, "EXECUTE", "GRANT", "DATABASE", None),
        (CLERK, "EXECUTE", "DENY", "OBJECT_OR_COLUMN", samples.RAW),
        (CLERK, "DELETE", "REVOKE", "DATABASE", 0),
        (CLERK, "SELECT", "GRANT", "OBJECT_OR_COLUMN", samples.GUEST_TABLE),
        (None, "UPDATE", "GRANT", "DATABASE", 0),
    ]
    fields = (
        "grantee_principal_id",
        "permission_name",
        "state_desc",
        "class_desc",
        "major_id",
    )
    security = samples.SECURITY_METADATA | {
        "principals": [
            *samples.SECURITY_METADATA["principals"][1:],
            {"principal_id": PUBLIC, "name": "Public", "type": "R"},
        ],
        "permissions": [dict(zip(fields, permission)) for permission in permissions],
    }
    tables = samples.SAMPLE_TABLES | {
        "sql_databases": [samples.database(1, 5, "Shop", **security)]
    }

    assert_rows(
        effective_permissions(Catalog.of(snapshot(spark, **tables))),
        [
            ("clerk", "Raw", "select", True, False),
            ("clerk", "Raw", "insert", False, True),
            ("clerk", "Load", "execute", True, False),
            ("clerk", "Sealed", "execute", True, False),
        ],
        *("principal_name", "object_name", "permission_name", "allowed", "is_direct"),
    )
