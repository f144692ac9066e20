"""DuckDB reference queries for the corpus job results that can be expressed in SQL."""

_WORDS = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_ASCII_LOWER = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

SIMILAR_DOCUMENTS_SQL = f"""
WITH RECURSIVE
worded AS (SELECT doc_id, {_WORDS.format(_ASCII_LOWER)} AS words FROM documents),
placed AS (SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM worded),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER w, lead(word, 2) OVER w, lead(word, 3) OVER w) AS s
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(1, n - 3)),
sizes AS (SELECT doc_id, count(s) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b ON a.s = b.s AND a.doc_id != b.doc_id GROUP BY ALL),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 85 * (a.n + b.n - shared.n)),
reached(doc_id, other) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, links.other FROM reached JOIN links ON links.one = reached.other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n
"""

NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS v FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 50 = 0)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 5
"""

FILTER_INTERACTIONS_SQL = f"""
WITH RECURSIVE
orders(filter_order) AS (
    SELECT '' UNION ALL
    SELECT filter_order || letter FROM orders, unnest(['A', 'B', 'C', 'D', 'E']) AS letters(letter)
    WHERE NOT contains(filter_order, letter)),
texts AS (
    SELECT doc_id, coalesce(lang, '') AS part, coalesce(text, '') AS body, {_WORDS.format("text")} AS words
    FROM documents),
failed AS (
    SELECT doc_id, part, concat(
        if(len(words) < 200, 'A', ''),
        if(100 * len(list_distinct(words)) < 50 * len(words), 'B', ''),
        if(100 * len(regexp_extract_all(body, '[A-Z]')) > 3 * length(body), 'C', ''),
        if(regexp_matches(body, '[#$%&*|]'), 'D', ''),
        if(doc_id > min(doc_id) OVER (PARTITION BY body), 'E', '')) AS fails
    FROM texts),
steps AS (
    SELECT part, filter_order, step::INT AS step, filter_order[step] AS letter, fails, doc_id,
        translate(fails, left(filter_order, step - 1), '') = fails AS arrives, contains(fails, letter) AS fails_here
    FROM failed, orders, range(1, 6) AS numbers(step) WHERE length(filter_order) = 5),
counts AS (
    SELECT part, filter_order, step, letter,
        count(*) FILTER (arrives AND NOT fails_here) AS kept,
        count(*) FILTER (arrives AND fails_here) AS removed,
        count(*) FILTER (fails_here AND NOT arrives) AS redundant,
        count(*) FILTER (fails = letter) AS unique_fails,
        count(*) FILTER (arrives AND fails_here AND is_good) AS good_lost,
        count(*) FILTER (arrives AND fails_here AND is_toxic) AS toxic_lost
    FROM steps LEFT JOIN (
        SELECT doc_id, bool_or(quality = 1) AS is_good, bool_or(toxic = 1) AS is_toxic FROM labels GROUP BY doc_id)
        USING (doc_id)
    GROUP BY ALL)
SELECT * EXCLUDE (letter), (sum(removed) OVER (PARTITION BY part, letter))::BIGINT AS shapley FROM counts
"""

_TERMS = rf"unnest(regexp_extract_all({_ASCII_LOWER}, '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'))"

BENCHMARK_MATCHES_SQL = f"""
WITH
postings AS (SELECT doc_id, term, count(*) AS tf FROM (SELECT doc_id, {_TERMS} AS term FROM documents) GROUP BY ALL),
totals AS (SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings),
norms AS (
    SELECT doc_id, 75 + 25 * sum(tf) * documents // terms AS m FROM postings, totals GROUP BY doc_id, documents, terms),
weights AS (
    SELECT term, floor(1000 * ln((2 * documents + 2) / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, totals GROUP BY term, documents),
scores AS (
    SELECT item_id, doc_id, sum(weight * (1000000000 * tf // (1000 * tf + 12 * m)))::BIGINT AS score
    FROM (SELECT item_id, {_TERMS} AS term FROM benchmark)
    JOIN weights USING (term) JOIN postings USING (term) JOIN norms USING (doc_id) GROUP BY ALL)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
