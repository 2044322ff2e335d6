"""Reference DuckDB queries over the ``documents`` table, used to validate jobs that can be expressed in SQL."""

_WORDS_CTE = r"""
worded AS (SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents)"""

REPEATED_PASSAGES_SQL = f"""
WITH {_WORDS_CTE},
word AS (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM worded),
phrase AS (
    SELECT *, if(count(*) OVER ahead = 20, string_agg(word, ' ') OVER ahead, NULL) AS phrase
    FROM word
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
),
judged AS (
    SELECT *, phrase IS NOT NULL AND row_number() OVER (PARTITION BY phrase ORDER BY doc_id, place) > 1 AS repeats
    FROM phrase
),
covered AS (SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone FROM judged)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""

NEAR_DUPLICATE_CLASSES_SQL = f"""
WITH RECURSIVE {_WORDS_CTE},
shingled AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))])
        AS shingles
    FROM worded
),
shingle AS (SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM shingled),
link AS MATERIALIZED (
    SELECT one.doc_id, other.doc_id AS partner
    FROM shingle AS one JOIN shingle AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 5 * count(*) >= 4 * (one.size + other.size - count(*))
),
reach AS (
    SELECT doc_id, partner FROM link
    UNION
    SELECT reach.doc_id, link.partner FROM reach JOIN link ON reach.partner = link.doc_id
)
SELECT doc_id, min(partner) AS class_id, count(*) AS class_size,
       (SELECT count(*) - 1 FROM link WHERE link.doc_id = reach.doc_id) AS n_links
FROM reach
GROUP BY doc_id
"""
