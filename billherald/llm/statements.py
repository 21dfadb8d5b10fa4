"""DuckDB reference queries for the columns of :mod:`billherald.llm.queries` that SQL can reproduce exactly."""

_ASCII_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)
_LOWER_TEXT = _ASCII_LOWER.format("coalesce(text, '')")
_WORDS = rf"regexp_extract_all({_LOWER_TEXT}, '[^\x20\x09-\x0D]+')"

# All katz_scores columns except the model score. The end-of-text token is a space, so it cannot collide with a word.
UNIGRAM_BASELINE_SQL = f"""
WITH tokens AS (
    SELECT doc_id, xor(checksum, 4294967295) % 10 = 0 AS held_out, unnest(list_append({_WORDS}, ' ')) AS token
    FROM (
        SELECT *, list_reduce(
            flatten([[(ascii(digit) >> n)::BIGINT & 1 FOR n IN range(8)] FOR digit IN split(doc_id::TEXT, '')]),
            lambda state, next_bit: xor(state >> 1, 3988292384 * xor(state & 1, next_bit)),
            4294967295
        ) AS checksum
        FROM documents
    )
),
counts AS (SELECT token, count(*) AS times FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT sum(times)::BIGINT AS train_tokens, count(*) AS vocabulary FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(times) AS n_known, train_tokens,
    sum(log10((coalesce(times, 0) + 0.1) / (train_tokens + 0.1 * (vocabulary + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""

# The url_verdicts columns up to and including the longest matching site rule.
LONGEST_SITE_RULES_SQL = f"""
WITH parts AS (
    SELECT page_id, {_ASCII_LOWER.format("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
        regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
),
rules(domain, prefix) AS (
    VALUES ('org', '/'), ('example.org', '/es/'), ('example.org', '/en/1'), ('com', '/fr/'), ('com', '/de/')
)
SELECT *, (
    SELECT max_by(domain || prefix, length(domain || prefix)) FROM rules
    WHERE ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
) AS rule
FROM parts
"""

# The license_findings columns determined by the base phrases.
BASE_PHRASE_PLACES_SQL = rf"""
WITH split AS (
    SELECT doc_id, regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words FROM documents
),
places AS (
    SELECT doc_id, place, CASE
        WHEN word = 'cc' AND second = 'by' THEN 'cc-by'
        WHEN word = 'general' AND second = 'public' AND third = 'license' THEN 'gpl'
        WHEN word = 'all' AND second = 'rights' AND third = 'reserved' THEN 'reserved'
    END AS label
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS place,
            unnest(words) AS word, unnest(words[2:]) AS second, unnest(words[3:]) AS third
        FROM split
    )
    WHERE label IS NOT NULL
)
SELECT doc_id, len(words) AS n_words, count(label) AS n_base, min(place) AS first_word, max(place) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM split LEFT JOIN places USING (doc_id)
GROUP BY ALL
"""

# All near_duplicate_groups columns, computed by comparing every pair of documents that share a shingle.
NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, second, third, fourth) AS shingle
    FROM (
        SELECT doc_id, unnest(range(len(words))) AS place, unnest(words) AS word,
            unnest(words[2:]) AS second, unnest(words[3:]) AS third, unnest(words[4:]) AS fourth
        FROM (SELECT doc_id, {_WORDS} AS words FROM documents)
    )
    WHERE place = 0 OR fourth IS NOT NULL
),
sizes AS (SELECT doc_id, count(shingle) AS n_shingles FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
sized AS (FROM shingles JOIN sizes USING (doc_id)),
links AS (
    SELECT one.doc_id, other.doc_id AS other_id
    FROM sized AS one JOIN sized AS other USING (shingle)
    GROUP BY one.doc_id, other.doc_id, one.n_shingles, other.n_shingles
    HAVING 100 * count(*) >= 80 * (one.n_shingles + other.n_shingles - count(*))
),
reached(doc_id, other_id) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT reached.doc_id, links.other_id FROM reached JOIN links ON reached.other_id = links.doc_id
)
SELECT doc_id, n_shingles, min(other_id) AS component_id, doc_id = min(other_id) AS kept
FROM sizes JOIN reached USING (doc_id)
GROUP BY doc_id, n_shingles
"""

# The benchmark_contamination flag. Only valid when every copied benchmark item is complete and unedited.
VERBATIM_CONTAMINATION_SQL = r"""
WITH items AS MATERIALIZED (SELECT trim(regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g')) AS words FROM benchmark),
texts AS MATERIALIZED (SELECT doc_id, regexp_replace(lower(text), '[^\pL\pN]+', ' ', 'g') AS words FROM documents)
SELECT doc_id, EXISTS (FROM items WHERE contains(texts.words, items.words)) AS contaminated FROM texts
"""

# All benchmark_rankings columns, computed by scoring every item-document pair that shares a term.
_TERMS = rf"unnest(regexp_extract_all({_LOWER_TEXT}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term"
BENCHMARK_RANKINGS_SQL = f"""
WITH postings AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} FROM documents) GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf) AS length FROM postings GROUP BY doc_id),
totals AS (SELECT count(*) AS n_documents, sum(length) AS n_terms FROM lengths),
norms AS (SELECT doc_id, 100 - 25 + 25 * length * n_documents // n_terms AS norm FROM lengths, totals),
weights AS (
    SELECT term, floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, n_documents
),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 12 * norm)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 20
"""
