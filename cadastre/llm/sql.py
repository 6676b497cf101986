"""DuckDB SQL equivalents of the corpus queries, where expressible, used to validate their results."""

LOWER_TEXT = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
WHITESPACE_TOKEN_PATTERN = r"'[^\x20\x09-\x0D]+'"
INDEX_WORD_PATTERN = r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'"

# Also requires a "training" table containing the ids of the training documents.
UNIGRAM_SCORES = f"""
WITH tokens AS (
  SELECT doc_id, unnest(list_append(regexp_extract_all({LOWER_TEXT}, {WHITESPACE_TOKEN_PATTERN}), '')) AS token FROM documents
), counts AS (
  SELECT token, count(*) AS c FROM tokens SEMI JOIN training USING (doc_id) GROUP BY token
)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, (SELECT sum(c) FROM counts)::BIGINT AS train_tokens,
       sum(log10((coalesce(c, 0) + 0.1) / (SELECT sum(c) + 0.1 * (count(*) + 1) FROM counts))) AS base_score
FROM tokens LEFT JOIN counts USING (token)
GROUP BY doc_id
"""

BENCHMARK_CONTAMINATION = f"""
WITH texts AS (
  SELECT doc_id, regexp_extract_all({LOWER_TEXT}, {INDEX_WORD_PATTERN}) AS words FROM documents
), items AS (
  SELECT item_id, regexp_extract_all({LOWER_TEXT}, {INDEX_WORD_PATTERN}) AS words FROM benchmark
), windows AS (
  SELECT item_id, unnest([words[i:i + 9] FOR i IN range(1, greatest(len(words) - 8, 2))]) AS phrase FROM items
), runs AS (
  SELECT doc_id, unnest([words[i:i + n - 1] FOR i IN range(1, len(words) - n + 2)]) AS phrase,
         unnest(range(1, len(words) - n + 2)) AS start
  FROM texts JOIN (SELECT DISTINCT len(phrase) AS n FROM windows) ON n BETWEEN 1 AND len(words)
), hits AS (
  SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + len(phrase))) AS place
  FROM runs JOIN windows USING (phrase)
)
SELECT doc_id, len(words) AS n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id)
GROUP BY doc_id, n_words
"""

ARCHIVED_PAGES = """
SELECT page_id, payload_bytes, payload_digest,
       if(original < page_id, 'revisit', 'response') AS record_type, if(original < page_id, original, NULL) AS refers_to
FROM (
  SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
         if(strlen(payload) >= 100, min(page_id) OVER (PARTITION BY payload), NULL) AS original
  FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)
)
"""

QUALITY_COUNTS = f"""
WITH texts AS (
  SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, {WHITESPACE_TOKEN_PATTERN}) AS words,
         [line FOR line IN string_split(whole, chr(10)) IF regexp_matches(line, {WHITESPACE_TOKEN_PATTERN})] AS lines
  FROM documents
), windows AS (
  SELECT doc_id, unnest([words[i:i + 4] FOR i IN range(1, len(words) - 3)]) AS phrase,
         unnest(range(1, len(words) - 3)) AS start
  FROM texts
), repeats AS (
  SELECT doc_id, list_unique(flatten(list(range(start, start + 5)))) AS repeated
  FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1)
  GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(whole) - length(regexp_replace(whole, {WHITESPACE_TOKEN_PATTERN}, '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - list_unique(lines)::BIGINT AS n_dup_lines,
       coalesce(repeated, 0)::BIGINT AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

FILL_IN_MIDDLE_DIGESTS = r"""
WITH drawn AS (
  SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[^\n]*\n|[^\n]+') AS lines, len(lines) AS n,
         [('0x' || sha256('7:' || doc_id)[i + 1:i + 8])::BIGINT FOR i IN [0, 8, 16, 24]] AS h
  FROM documents
), parts AS (
  SELECT doc_id, whole, n, least(h[1] % (n + 1), h[2] % (n + 1)) AS a, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS b,
         coalesce(array_to_string(lines[1:a], ''), '') AS head,
         coalesce(array_to_string(lines[a + 1:b], ''), '') AS middle,
         coalesce(array_to_string(lines[b + 1:n], ''), '') AS tail,
         if(whole = '' OR regexp_matches(whole, '<[PSM]>'), 'plain', if(h[4] % 100 < 50, 'spm', 'psm')) AS form
  FROM drawn
)
SELECT doc_id, n, form,
       if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
                        WHEN 'spm' THEN '<S>' || tail || '<P>' || head || '<M>' || middle
                        ELSE whole END) AS output_sha256,
       sha256(whole) AS restored_sha256
FROM parts
"""

# Statements that reproduce a query's full result, keyed by query name.
STATEMENTS = {
    "benchmark_contamination": BENCHMARK_CONTAMINATION,
    "warc_round_trip": ARCHIVED_PAGES,
    "fill_in_middle_round_trip": FILL_IN_MIDDLE_DIGESTS,
}
