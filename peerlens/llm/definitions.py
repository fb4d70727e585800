"""DuckDB reference SQL that defines the expected output of the exact corpus queries.

These are brute-force implementations, suitable only for small tables. The tests use them as oracles.
"""

NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE words AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS s
    FROM words WHERE len(w) > 0
), sizes AS (
    SELECT doc_id, count(s) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), sized AS (
    SELECT * FROM shingles JOIN sizes USING (doc_id)
), links AS (
    SELECT a.doc_id AS one, b.doc_id AS other FROM sized a JOIN sized b USING (s)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 85 * (a.n + b.n - count(*))
), reach AS (
    SELECT doc_id, doc_id AS reached FROM sizes
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = min(reached) AS kept
FROM sizes JOIN reach USING (doc_id) GROUP BY doc_id, n
"""

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id != c.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""

TEXT_STATISTICS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS t, regexp_extract_all(t, '[^\x20\x09-\x0D]+') AS w,
           [l FOR l IN string_split(t, chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(w) - 6)) AS start, unnest([w[i:i + 7] FOR i IN range(1, len(w) - 6)]) AS content
    FROM split
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, content) > 1
), repeats AS (
    SELECT doc_id, count(DISTINCT start + step) AS n FROM repeated, range(8) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(w) AS n_words, length(regexp_replace(t, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(t, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n, 0) AS n_repeat_words, n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)
"""

URL_VERDICTS_SQL = r"""
WITH sites(site, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), patterns(pattern, meaning) AS (
    VALUES ('||ads.', '^([^/]*\.)?ads\.'), ('||adserver^', '^([^/]*\.)?adserver([^A-Za-z0-9]|$)'),
           ('||tracker.', '^([^/]*\.)?tracker\.'), ('/login^', '/login([^A-Za-z0-9]|$)'),
           ('/signup^', '/signup([^A-Za-z0-9]|$)'), ('/cart^', '/cart([^A-Za-z0-9]|$)'),
           ('/checkout^', '/checkout([^A-Za-z0-9]|$)'), ('/wp-admin/', '/wp-admin/'),
           ('/tag/*/page/', '/tag/.*/page/'), ('/feed|', '/feed$'), ('/sitemap*.xml|', '/sitemap.*\.xml$'),
           ('/*.exe|', '/.*\.exe$'), ('/*.zip|', '/.*\.zip$')
), addresses AS (
    SELECT page_id, regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1) AS spelled,
           translate(spelled, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), judged AS (
    SELECT *, list_max(list_intersect(
        regexp_extract_all(host, '[a-z0-9]+'),
        ['casino', 'bets', 'betting', 'poker', 'porn', 'xxx', 'adult', 'pills', 'viagra']
    )) AS word, (SELECT max(pattern) FROM patterns WHERE regexp_matches(host || path, meaning, 's')) AS fitting
    FROM addresses LEFT JOIN sites ON suffix('.' || host, '.' || site) AND starts_with(path, prefix)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(site || prefix) DESC) = 1
)
SELECT page_id, host, path, site || prefix AS rule,
       coalesce(verdict, if(word IS NULL AND fitting IS NULL, 'allow', 'block')) AS verdict,
       if(site IS NULL, word, NULL) AS keyword, if(site IS NULL AND word IS NULL, fitting, NULL) AS pattern
FROM judged
"""

REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS w FROM documents
), words AS (
    SELECT doc_id, len(w) AS n, unnest(range(len(w))) AS place, unnest(w) AS word FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING
    ) AS content
    FROM words
), judged AS (
    SELECT doc_id, place, word, place + 35 <= n AND count(*) OVER (PARTITION BY content) > 1 AS repeats FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 34 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM split LEFT JOIN marked USING (doc_id) GROUP BY doc_id
"""

REPEATED_BYTES_SQL = """
WITH spelled AS (
    SELECT doc_id, hex(encode(coalesce(text, ''))) AS digits, length(digits) // 2 AS n FROM documents
), windows AS (
    SELECT doc_id, n, unnest(range(n)) AS place, unnest([substr(digits, 2 * i + 1, 100) FOR i IN range(n)]) AS content
    FROM spelled
), judged AS (
    SELECT doc_id, place, left(content, 2) AS byte,
           place + 50 <= n AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM judged
), edged AS (
    SELECT *, removed AND NOT lag(removed, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked
)
SELECT doc_id, count(byte) AS n_bytes, count(*) FILTER (removed) AS n_removed, count(*) FILTER (opens) AS n_spans,
       sha256(unhex(coalesce(string_agg(byte, '' ORDER BY place) FILTER (NOT removed), ''))) AS kept_sha256
FROM spelled LEFT JOIN edged USING (doc_id) GROUP BY doc_id
"""

WITHOUT_SHARED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS content FROM lines
), judged AS (
    SELECT *, content != '' AND count(DISTINCT source) OVER (PARTITION BY content) >= 5 AS shared FROM trimmed
), rebuilt AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT shared), '') AS rest,
           count(*) FILTER (shared) AS n
    FROM judged GROUP BY doc_id
)
SELECT doc_id, rest AS text, coalesce(n, 0) AS n_lines_removed FROM documents LEFT JOIN rebuilt USING (doc_id)
"""

EXACT_DUPLICATES_SQL = """
WITH normalised AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS t
    FROM documents
)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size, doc_id = keep_id AS kept,
       sha256(t) AS text_sha256
FROM normalised WINDOW same AS (PARTITION BY t)
"""
