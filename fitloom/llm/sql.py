"""Brute-force DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

_WORDS = r"regexp_extract_all({text}, '[^\x20\x09-\x0D]+')"
_TEXT = "coalesce(text, '')"
_LOWERED = (
    f"translate({_TEXT}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_TERMS = rf"regexp_extract_all({_LOWERED}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"


def _word_windows_sql(size: str | int) -> str:
    """Build SQL for the ``start`` and ``passage`` columns of each sliding window of length ``size`` over ``words``."""
    starts = f"range(1, len(words) - {size} + 2)"
    passages = f"list_transform({starts}, lambda i: array_to_string(words[i : i + {size} - 1], ' '))"
    return f"unnest({starts}) AS start, unnest({passages}) AS passage"


BENCHMARK_CONTAMINATION = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_TERMS} AS words FROM documents),
items AS MATERIALIZED (SELECT item_id, {_TERMS} AS words, least(len(words), 10) AS size FROM benchmark),
item_windows AS (SELECT item_id, {_word_windows_sql("size")} FROM items WHERE size > 0),
doc_windows AS (SELECT doc_id, size, {_word_windows_sql("size")} FROM docs, (SELECT DISTINCT size FROM items WHERE size > 0)),
hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(d.start, d.start + size)) AS position
    FROM doc_windows d JOIN item_windows USING (passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT position) AS n_hit, count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM docs LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE docs AS MATERIALIZED (SELECT doc_id, {_WORDS.format(text=_LOWERED)} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id, passage
    FROM (SELECT doc_id, {_word_windows_sql("least(len(words), 5)")} FROM docs WHERE len(words) > 0)
),
sizes AS (SELECT doc_id, count(passage) AS size FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
common AS (
    SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (passage) GROUP BY ALL
),
links AS MATERIALIZED (
    SELECT a, b FROM common JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * n >= 75 * (x.size + y.size - n)
),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM docs UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, size AS n_shingles, min(other) AS component_id FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

REPEATED_PASSAGES = f"""
WITH docs AS MATERIALIZED (SELECT doc_id, {_WORDS.format(text=_TEXT)} AS words FROM documents),
repeated AS (FROM (SELECT doc_id, {_word_windows_sql(35)} FROM docs) QUALIFY count(*) OVER (PARTITION BY passage) > 1),
covered AS (SELECT doc_id, unnest(range(start, start + 35)) AS position FROM repeated),
placed AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS position FROM docs),
kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY position) AS text
    FROM placed ANTI JOIN covered USING (doc_id, position) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, n_words - coalesce(n, 0) AS n_removed, sha256({_TEXT}) AS kept_sha256
FROM docs LEFT JOIN kept USING (doc_id)
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest FROM pages
),
firsts AS (
    SELECT *, if(payload_bytes >= 100, min(page_id) OVER (PARTITION BY payload_digest), page_id) AS first FROM payloads
)
SELECT * EXCLUDE (first), if(first = page_id, 'response', 'revisit') AS record_type, nullif(first, page_id) AS refers_to
FROM firsts
"""
