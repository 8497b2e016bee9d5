"""Brute-force reference SQL for corpus queries, in DuckDB's dialect."""

from string import ascii_lowercase, ascii_uppercase

_LOWERCASE_TEXT = (
    f"translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}')"
)
_WORD_PATTERN = r"'[^\x20\x09-\x0D]+'"


def _ngrams_sql(width: int) -> str:
    """Build SQL for the n-gram (``gram``) at each word position (``place``) in ``texts``."""
    lead_exprs = ", ".join(
        f"lead(word, {offset}) OVER reading" for offset in range(width)
    )
    return f"""
    SELECT doc_id, place, n_words, concat_ws(' ', {lead_exprs}) AS gram
    FROM (
        SELECT doc_id, len(words) AS n_words, unnest(words) word, unnest(range(len(words))) place
        FROM texts
    )
    WINDOW reading AS (PARTITION BY doc_id ORDER BY place)
    """


JACCARD_COMPONENTS = f"""
WITH RECURSIVE
texts AS (SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, {_WORD_PATTERN}) AS words FROM documents),
grams AS (
    SELECT DISTINCT doc_id, gram FROM ({_ngrams_sql(4)}) WHERE place <= greatest(n_words - 4, 0)
),
sets AS (SELECT doc_id, count(gram) AS size FROM texts LEFT JOIN grams USING (doc_id) GROUP BY 1),
postings AS MATERIALIZED (FROM grams JOIN sets USING (doc_id)),
links AS MATERIALIZED (
    SELECT a.doc_id, b.doc_id AS other
    FROM postings a JOIN postings b ON a.gram = b.gram AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM sets
    UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
)
SELECT doc_id, size AS n_shingles,
    (SELECT min(other) FROM reached r WHERE r.doc_id = s.doc_id) AS component_id,
    (SELECT count(*) FROM links l WHERE l.doc_id = s.doc_id) AS n_links
FROM sets s
"""

# The leading columns of ``rule_verdicts``, which don't depend on learned thresholds.
BASE_RULE_COUNTS = f"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, {_WORD_PATTERN}) AS words,
        [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, {_WORD_PATTERN})] AS lines
    FROM documents
),
windows AS (FROM ({_ngrams_sql(5)}) WHERE place + 5 <= n_words),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, gram) > 1), range(5) steps(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
    coalesce(length(array_to_string(words, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(repeated, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN repeats USING (doc_id)
"""

# The leading columns of ``license_findings``, which cover the four base license names.
BASE_LICENSE_POSITIONS = rf"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all({_LOWERCASE_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM documents
),
names(phrase, label) AS (VALUES
    ('gnu general public license', 'gpl'), ('apache license', 'apache'), ('cc by', 'cc-by'),
    ('mit license', 'mit')
),
places AS (
    SELECT doc_id, place, label
    FROM ({_ngrams_sql(4)}) JOIN names ON starts_with(gram || ' ', phrase || ' ')
)
SELECT doc_id, len(words) AS n_words, count(place) AS n_base, min(place) AS first_word,
    max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM texts LEFT JOIN places USING (doc_id)
GROUP BY doc_id, n_words
"""
