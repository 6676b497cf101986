"""Extract object references from T-SQL statements using regexes rather than a parser.

A statement is represented as a string of tokens with a separator before and after each, with comments
and string literals removed. A qualified name is a single token, so a bracketed identifier is never mistaken
for a keyword. Each subquery is extracted into its own *block*, so no pattern has to balance parentheses.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadastre.functions.evaluation import let
from cadastre.functions.text import ColumnOrName, null_if_empty

# Delimiters between tokens, between the parts of a qualified name, between statements, and between
# the parts of one statement, such as an INSERT and its SELECT.
TOKEN_SEPARATOR = "\x1f"
DOT = "\x1e"
BREAK = "\x1d"
PAUSE = "\x1c"

# Placeholders for all columns, and for dynamic SQL text that is only known at runtime.
ALL_COLUMNS = "*"
UNKNOWN_PLACEHOLDER = "@@"

IDENTIFIER = r'[\p{L}_@#][\p{L}\p{N}_@#$]*+|\[(?:[^\]]++|\]\])*+\]?|"[^"]*+"?'
QUOTES = r'\A[\["]|[\]"]\z'
LITERAL = r"N?'(?:[^']++|'')*+'?"
LINE_COMMENT = r"--[^\r\n]*+"
COMMENT = rf"{LINE_COMMENT}|/\*.*?(?:\*/|\z)"
TOKEN = rf"(?s){COMMENT}|{LITERAL}|({IDENTIFIER}|\d[\w.]*+|\.++|[(),;=*])"

# In the patterns below, a space represents the token separator.
FROM_TERMINATORS = (
    "where|set|group|order|having|union|except|intersect|option|when (?:not )?matched|output|values|select|into|"
    "begin|if|while|return|go|print|raiserror|throw|open|close|commit|rollback|for (?!system_time)[^ ]++"
)
JOIN_KEYWORDS = "join|inner|left|right|full|cross|outer|on|using"
CLAUSE_KEYWORDS = (
    f"{FROM_TERMINATORS}|{JOIN_KEYWORDS}|with|when|from|as|for|pivot|unpivot|end|else"
)
STATEMENT_KEYWORDS = "select|insert|update|delete|merge|truncate|exec|execute|create|alter|drop|declare|fetch"
NAME = rf"(?!(?:{CLAUSE_KEYWORDS}) )[^ (),;=*\d][^ ]*+"
NAME_LIST = rf"{NAME}(?: , {NAME})*+"
TOP = r"(?:top (?:\( [^ ]++ \)|[^ ]++) (?:percent )?(?:with ties )?)?+"
CTE_START = rf"({NAME}) (?:\( {NAME_LIST} \) )?as \("
CTE_AND_TABLE = rf"(?s) (?:with|,) {CTE_START}(?=(?:.*? from ({NAME}))?)"
CALLED_NAME = (
    rf"(?: exec(?:ute)?(?: @[^ ]++ =)?+|(?= [^ {DOT}]*+{DOT}[^ ]*+ \( )) ({NAME})"
)

# A statement ends at a semicolon, or before a statement keyword or WITH clause unless that starts a subquery, is a
# MERGE action or names a trigger event. A part matching INCOMPLETE_STATEMENT continues into the next part.
NOT_AFTER_CONTINUATION = r"(?<! \( | then | after | for | of | , )"
STATEMENT_END = rf" (?:(?<= ; )|(?=(?:{STATEMENT_KEYWORDS}|with {CTE_START}) ){NOT_AFTER_CONTINUATION})"
INCOMPLETE_STATEMENT = rf"\A (?:with {CTE_START}|insert (?!.* values ))| (?:union|union all|except|intersect) \z"

MODIFIED_TABLE = (
    rf"\A (?:update {TOP}|delete {TOP}(?:from )?+|merge {TOP}(?:into )?+)({NAME}.*)"
)
INSERT_OR_TRUNCATE_TARGET = rf"(?:\A (?:insert {TOP}(?:into )?+|truncate table )|(?<!\A merge) into )({NAME} (?:\( {NAME_LIST} \))?)"
TABLE_HINT = r" with \((?:[^()]++|\([^()]*+\))*+\)"
MERGE_INSERT_COLUMNS = rf" then insert (\( {NAME_LIST} \)|values)"
ASSIGNED_COLUMN = rf" (?:set|,) ({NAME}) =(?= )"

# The first alternative skips DELETE FROM and FETCH ... FROM, where FROM does not read a table.
FROM_CLAUSE = rf"(?s)\A (?:delete {TOP}from|fetch .*)| (?:from|using)( .*?)(?= (?:{FROM_TERMINATORS}|;) |\z)"
LISTED_TABLE = rf"(?:\A| ,| join| apply) ({NAME}(?: as)?(?: {NAME})?)"
ALIASED_TABLE = rf"\A{NAME}(?: as)?(?: {NAME})?"
UNQUALIFIED_STAR = rf"( (?:select (?:all |distinct )?{TOP}|, ))\*(?= )"
REFERENCED_NAME = r"(?<! as) ([^ (),;=*\d@][^ ]*+)"
INNERMOST_GROUP = r" \( ((?:[^ ()][^ ]*+ )*+)\)(?= )"


def statements(sql: ColumnOrName) -> Column:
    """Split a script into the lowercase, tokenized statements that the other functions expect."""
    tokens = F.lower(
        F.array_join(
            F.array_remove(F.regexp_extract_all(sql, F.lit(TOKEN)), ""), TOKEN_SEPARATOR
        )
    )
    for search, replacement in (
        (f"{TOKEN_SEPARATOR}.{TOKEN_SEPARATOR}", DOT),
        (f"{TOKEN_SEPARATOR}..{TOKEN_SEPARATOR}", DOT * 2),
        ("]]", "]"),
    ):
        tokens = F.replace(tokens, F.lit(search), F.lit(replacement))
    # Table hints and the star in EXISTS (SELECT *) do not read any columns.
    tokens = _replace(
        _replace(tokens, TABLE_HINT, ""), r"( exists \( select )\*", "$1@"
    )
    parts = F.split(
        F.concat(
            F.lit(TOKEN_SEPARATOR),
            _replace(tokens, STATEMENT_END, f" {BREAK} "),
            F.lit(TOKEN_SEPARATOR),
        ),
        BREAK,
    )
    delimited_parts = F.transform(
        parts,
        lambda part: F.concat(
            part,
            F.when(_contains_pattern(part, INCOMPLETE_STATEMENT), PAUSE).otherwise(
                BREAK
            ),
        ),
    )
    return F.split(F.array_join(delimited_parts, ""), BREAK)


def extract_table_references(statement: Column) -> Column:
    """Return ``name``, ``is_written``, ``written_columns`` and ``other_names`` for each table reference.

    ``other_names`` holds candidate columns, to be resolved against the catalog. An unqualified name is
    attributed to the tables in its own block, and a qualified name to the table with that name or alias
    in the same or an enclosing block. Variables, temporary tables, common table expressions (CTEs) and
    names built at runtime are excluded. A write to a CTE is attributed to the CTE's first table.
    """

    def resolve_cte(reference: Column, cte: Column) -> Column:
        matches_cte = ~reference["name"].contains(DOT) & (
            name_part(reference["name"], 1) == name_part(cte[0], 1)
        )
        base_table = F.when(reference["is_written"], null_if_empty(cte[1]))
        return F.when(matches_cte, reference.withField("name", base_table)).otherwise(
            reference
        )

    def extract_references(ctes: Column) -> Column:
        blocks = F.flatten(F.transform(F.split(statement, PAUSE), _split_query_blocks))
        references = F.concat(
            F.flatten(F.transform(blocks, _extract_block_tables)),
            _extract_insert_or_truncate_targets(statement),
        )
        references = F.transform(
            references, lambda reference: F.aggregate(ctes, reference, resolve_cte)
        )
        return F.filter(
            references,
            lambda reference: ~reference["name"].rlike(
                rf"\A\[?[@#]|{UNKNOWN_PLACEHOLDER}"
            ),
        )

    cte_groups = (
        F.regexp_extract_all(statement, F.lit(_to_token_pattern(CTE_AND_TABLE)), group)
        for group in (1, 2)
    )
    return let(
        F.reverse(F.zip_with(*cte_groups, lambda name, table: F.array(name, table))),
        extract_references,
    )


def extract_routine_calls(statement: Column) -> Column:
    """Extract EXEC targets and possible function calls (qualified names followed by a parenthesis)."""
    return _extract_matches(statement, CALLED_NAME)


def name_part(name: ColumnOrName, index_from_end: int) -> Column:
    """Return one unquoted part of a qualified name (1 is the last), or null if that part is omitted."""
    return null_if_empty(
        F.rtrim(
            F.regexp_replace(
                F.split_part(name, F.lit(DOT), F.lit(-index_from_end)), QUOTES, ""
            )
        )
    )


def _split_query_blocks(part: Column) -> Column:
    """Split a statement part into its outer block and subqueries, collapsing parentheses innermost first.

    A subquery is replaced with "@" and its qualified names, which may be correlated references to outer tables.
    A parenthesized join is inlined. Any other group is replaced with "@" and the names it contains.
    """

    def is_subquery(group: Column) -> Column:
        return group.startswith(_to_token_pattern("select "))

    def build_replacement(group: Column) -> Column:
        names = _extract_matches(
            _prepend_separator(group), rf"(?! (?:{CLAUSE_KEYWORDS}) ){REFERENCED_NAME}"
        )
        names = F.when(
            is_subquery(group), F.filter(names, lambda name: name.contains(DOT))
        ).otherwise(names)
        is_join = ~is_subquery(group) & group.contains(_to_token_pattern(" join "))
        return F.when(is_join, F.btrim(group, F.lit(TOKEN_SEPARATOR))).otherwise(
            F.concat_ws(TOKEN_SEPARATOR, F.lit("@"), names)
        )

    def collapse_innermost_groups(blocks: Column, _: Column) -> Column:
        def replace_groups(groups: Column) -> Column:
            outer_segments = F.split(blocks[0], _to_token_pattern(INNERMOST_GROUP))
            segments = F.zip_with(
                outer_segments,
                F.transform(groups, build_replacement),
                lambda text, replacement: F.concat_ws(
                    TOKEN_SEPARATOR, text, replacement
                ),
            )
            subqueries = F.transform(F.filter(groups, is_subquery), _prepend_separator)
            return F.concat(
                F.array(F.array_join(segments, "")),
                F.slice(blocks, 2, F.size(blocks)),
                subqueries,
            )

        groups = F.regexp_extract_all(
            blocks[0], F.lit(_to_token_pattern(INNERMOST_GROUP))
        )
        return F.when(
            blocks[0].contains(_to_token_pattern(" ( ")), let(groups, replace_groups)
        ).otherwise(blocks)

    # Rewrite the columns that a MERGE inserts as assignments, so they are handled like those it updates.
    insert_columns = _replace(
        F.array_join(_extract_matches(part, MERGE_INSERT_COLUMNS), TOKEN_SEPARATOR),
        "\\Avalues\\z",
        f"( @{DOT}{ALL_COLUMNS} )",
    )
    rewritten_part = F.concat(
        _replace(part, MERGE_INSERT_COLUMNS, ""),
        _replace(insert_columns, r"[(,] ([^ ]++) \)?", "set $1 = "),
    )
    passes = F.array_repeat(F.lit(0), F.regexp_count(part, F.lit(r"\(")))
    return F.aggregate(
        passes, F.array(rewritten_part).cast("array<string>"), collapse_innermost_groups
    )


def _extract_block_tables(block: Column) -> Column:
    """Extract a block's source tables and its UPDATE, DELETE or MERGE target."""
    is_update_or_merge = _contains_pattern(block, r"\A (?:update|merge) ")
    assigned_columns = _unqualify_names(
        F.when(is_update_or_merge, _extract_matches(block, ASSIGNED_COLUMN)).otherwise(
            F.array()
        )
    )
    remaining_tokens = F.when(
        is_update_or_merge, _replace(block, ASSIGNED_COLUMN, "")
    ).otherwise(block)
    referenced_names = F.transform(
        F.array_distinct(
            _extract_matches(
                _replace(remaining_tokens, UNQUALIFIED_STAR, f"$1[{ALL_COLUMNS}]"),
                REFERENCED_NAME,
            )
        ),
        lambda name: F.struct(
            name_part(name, 2).alias("qualifier"), name_part(name, 1).alias("column")
        ),
    )

    def parse_aliased_table(table_expr: Column) -> Column:
        tokens = F.split(
            F.regexp_extract(table_expr, _to_token_pattern(ALIASED_TABLE), 0),
            TOKEN_SEPARATOR,
        )
        return F.struct(
            tokens[0].alias("name"),
            name_part(F.element_at(tokens, -1), 1).alias("label"),
        )

    def build_references(sources: Column, names: Column) -> Column:
        def get_candidate_columns(table: Column) -> Column:
            return F.filter(
                names,
                lambda name: F.coalesce(
                    name["qualifier"] == table["label"], F.lit(True)
                ),
            )["column"]

        def build_target_reference(table: Column) -> Column:
            alias_matches = F.filter(
                sources,
                lambda source: source["label"]
                == F.regexp_replace(table["name"], QUOTES, ""),
            )
            return _build_table_reference(
                F.coalesce(F.get(alias_matches, 0)["name"], table["name"]),
                True,
                assigned_columns,
                get_candidate_columns(table),
            )

        return F.concat(
            F.transform(
                sources,
                lambda table: _build_table_reference(
                    table["name"], False, F.array(), get_candidate_columns(table)
                ),
            ),
            F.transform(
                F.transform(
                    _extract_matches(block, MODIFIED_TABLE), parse_aliased_table
                ),
                build_target_reference,
            ),
        )

    table_exprs = F.flatten(
        F.transform(
            _extract_matches(block, FROM_CLAUSE),
            lambda clause: _extract_matches(clause, LISTED_TABLE),
        )
    )
    return let(
        F.transform(table_exprs, parse_aliased_table),
        lambda sources: let(
            referenced_names, lambda names: build_references(sources, names)
        ),
    )


def _extract_insert_or_truncate_targets(statement: Column) -> Column:
    """Extract the tables a statement inserts into or truncates. An insert with no column list writes all columns."""

    def extract_targets(part: Column) -> Column:
        def build_target_reference(target: Column) -> Column:
            explicit_columns = _unqualify_names(
                _extract_matches(target, rf" [(,] ({NAME})")
            )
            default_columns = F.when(
                _contains_pattern(part, r"\A truncate "), F.array()
            ).otherwise(F.lit([ALL_COLUMNS]))
            columns = F.when(F.size(explicit_columns) > 0, explicit_columns).otherwise(
                default_columns
            )
            return _build_table_reference(
                F.split(target, TOKEN_SEPARATOR)[0], True, columns, F.array()
            )

        return F.transform(
            _extract_matches(part, INSERT_OR_TRUNCATE_TARGET), build_target_reference
        )

    return F.flatten(F.transform(F.split(statement, PAUSE), extract_targets))


def _build_table_reference(
    name: Column, is_written: bool, written_columns: Column, other_names: Column
) -> Column:
    return F.struct(
        name.alias("name"),
        F.lit(is_written).alias("is_written"),
        written_columns.cast("array<string>").alias("written_columns"),
        other_names.cast("array<string>").alias("other_names"),
    )


def _to_token_pattern(pattern: str) -> str:
    return pattern.replace(" ", TOKEN_SEPARATOR)


def _prepend_separator(tokens: Column) -> Column:
    return F.concat(F.lit(TOKEN_SEPARATOR), tokens)


def _contains_pattern(tokens: Column, pattern: str) -> Column:
    return tokens.rlike(_to_token_pattern(pattern))


def _replace(tokens: Column, pattern: str, replacement: str) -> Column:
    return F.regexp_replace(
        tokens, _to_token_pattern(pattern), _to_token_pattern(replacement)
    )


def _extract_matches(tokens: Column, pattern: str) -> Column:
    return F.array_remove(
        F.regexp_extract_all(tokens, F.lit(_to_token_pattern(pattern))), ""
    )


def _unqualify_names(names: Column) -> Column:
    return F.array_compact(F.transform(names, lambda name: name_part(name, 1)))
