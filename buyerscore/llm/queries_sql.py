"""Brute-force DuckDB reference implementations of the corpus queries expressible in SQL."""

_WORDS_CTE = r"""
    texts AS (
        SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
        FROM documents)"""

EXACT_DUPLICATES_SQL = """
    WITH folded AS (
        SELECT doc_id, translate(
            coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
        FROM documents)
    SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
           doc_id = keep_id AS kept, sha256(text) AS text_sha256
    FROM folded WINDOW copies AS (PARTITION BY text)"""

REPEATED_PASSAGES_SQL = f"""
    WITH {_WORDS_CTE},
    placed AS (
        SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts),
    windows AS (
        SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS width
        FROM placed
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)),
    judged AS (
        SELECT *, width = 13 AND min(doc_id) OVER (PARTITION BY passage) < doc_id AS repeats
        FROM windows),
    covered AS (
        SELECT *, bool_or(repeats) OVER behind AS gone
        FROM judged WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING))
    SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
           sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), ''))
               AS kept_sha256
    FROM documents LEFT JOIN covered USING (doc_id)
    GROUP BY doc_id"""

NEAR_DUPLICATES_SQL = f"""
    WITH RECURSIVE {_WORDS_CTE},
    shingles AS (
        SELECT DISTINCT doc_id, unnest(
            [array_to_string(words[n:n + 4], ' ') FOR n IN range(1, greatest(len(words) - 3, 2))]
        ) AS shingle
        FROM texts),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT one.doc_id, other.doc_id AS partner
        FROM sized AS one JOIN sized AS other ON one.shingle IS NOT DISTINCT FROM other.shingle
        GROUP BY one.doc_id, other.doc_id, one.size, other.size
        HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))),
    reached AS (
        SELECT doc_id, doc_id AS origin FROM documents
        UNION
        SELECT partner, origin FROM reached JOIN links USING (doc_id) WHERE origin < partner)
    SELECT doc_id, class_id, n_links, doc_id = class_id AS kept
    FROM (SELECT doc_id, min(origin) AS class_id FROM reached GROUP BY doc_id)
    JOIN (SELECT doc_id, count(*) - 1 AS n_links FROM links GROUP BY doc_id) USING (doc_id)"""
