"""Brute-force DuckDB reference implementations of the ``queries`` that can be expressed in SQL."""

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWERCASE_TEXT = f"translate(coalesce(text, ''), '{_CAPITALS}', '{_CAPITALS.lower()}')"
_WHITESPACE_SPLIT_WORDS = rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x20\x09-\x0D]+')"
_PUNCTUATION_SPLIT_WORDS = (
    rf"regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def _ngrams_sql(table: str, key: str, words: str, size: str) -> str:
    """Build a subquery of word n-grams (``run``) with their position (``place``) and length (``width``).

    A non-empty text with fewer than ``size`` words yields one n-gram of all its words.
    """
    return f"""(
        SELECT {key}, width, unnest(places) AS place,
            unnest(list_transform(places, lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
        FROM (SELECT {key}, {words} AS words, least({size}, len(words)) AS width,
                range(1, len(words) - width + 2) AS places FROM {table})
        WHERE width > 0)"""


NEAR_DUPLICATES = f"""
    WITH RECURSIVE sets AS (SELECT DISTINCT doc_id, run FROM {_ngrams_sql("documents", "doc_id", _WHITESPACE_SPLIT_WORDS, "5")}),
    sizes AS (SELECT doc_id, count(*) AS n FROM sets GROUP BY ALL),
    shared AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS n FROM sets x JOIN sets y USING (run) GROUP BY ALL),
    links AS (
        SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
        WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
    reach(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
    SELECT doc_id, coalesce(any_value(n), 0) AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
    FROM reach LEFT JOIN sizes USING (doc_id) GROUP BY doc_id"""

BENCHMARK_LEAKS = f"""
    WITH windows AS (SELECT DISTINCT item_id, width, run FROM {_ngrams_sql("benchmark", "item_id", _PUNCTUATION_SPLIT_WORDS, "10")}),
    by_width AS (FROM documents, (SELECT DISTINCT width AS wanted FROM windows)),
    hits AS (
        SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS word
        FROM {_ngrams_sql("by_width", "doc_id", _PUNCTUATION_SPLIT_WORDS, "wanted")} JOIN windows USING (run, width)),
    summed AS (
        SELECT doc_id, count(DISTINCT word) AS words, count(DISTINCT item) AS items,
            string_agg(DISTINCT item, ',' ORDER BY item) AS listed
        FROM hits GROUP BY ALL)
    SELECT doc_id, len({_PUNCTUATION_SPLIT_WORDS}) AS n_words, coalesce(words, 0) AS n_hit, coalesce(items, 0) AS n_items,
        sha256(coalesce(listed, '')) AS items_sha256, n_hit > 0 AS contaminated
    FROM documents LEFT JOIN summed USING (doc_id)"""

BOILERPLATE_REMOVAL = r"""
    WITH lines AS (
        SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS trimmed
        FROM (SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
            FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents WHERE text <> ''))),
    spread AS (SELECT trimmed, trimmed <> '' AND count(DISTINCT source) >= 5 AS wide FROM lines GROUP BY trimmed),
    cleaned AS (
        SELECT doc_id, count(*) AS total, count(*) FILTER (wide) AS removed,
            string_agg(line, chr(10) ORDER BY place) FILTER (NOT wide) AS rest
        FROM lines JOIN spread USING (trimmed) GROUP BY ALL)
    SELECT doc_id, coalesce(total, 0) AS n_lines, coalesce(removed, 0) AS n_removed,
        CASE WHEN text IS NOT NULL THEN coalesce(rest, '') END AS text
    FROM documents LEFT JOIN cleaned USING (doc_id)"""

UNIGRAM_SCORES = f"""
    WITH tokens AS (SELECT doc_id, held_out, unnest(list_append({_WHITESPACE_SPLIT_WORDS}, ' end')) AS token
        FROM documents JOIN folds USING (doc_id)),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY ALL),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY ALL"""
