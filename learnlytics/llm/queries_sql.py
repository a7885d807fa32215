"""Reference SQL (DuckDB) for the corpus queries that SQL can state."""

RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
    SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                      '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS terms
    FROM documents
),
asked AS (
    SELECT DISTINCT item_id,
           unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')) AS term
    FROM benchmark
),
totals AS (SELECT COUNT(*) AS n_docs, CAST(SUM(len(terms)) AS BIGINT) AS n_terms FROM words WHERE len(terms) > 0),
held AS (
    SELECT doc_id, len(terms) AS n, term, COUNT(*) AS tf
    FROM (SELECT doc_id, terms, unnest(terms) AS term FROM words)
    GROUP BY ALL
),
weights AS (
    SELECT term, CAST(floor(1000 * ln((2 * n_docs + 2) / (2 * COUNT(*) + 1))) AS BIGINT) AS w
    FROM held, totals GROUP BY term, n_docs
),
scores AS (
    SELECT item_id, doc_id,
           CAST(SUM(w * ((1000000000 * tf) // (1000 * tf + 8 * (100 - 90 + (90 * n * n_docs) // n_terms)))) AS BIGINT) AS score
    FROM asked JOIN held USING (term) JOIN weights USING (term), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0
QUALIFY rank <= 10"""


FREQUENT_COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT COALESCE(lang, 'und') AS lang,
           unnest(string_split_regex(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                     '[.,;:!?\x0A-\x0D]')) AS piece
    FROM documents
),
sentences AS (SELECT lang, regexp_extract_all(piece, '[^\x20\x09]+') AS words FROM pieces),
totals AS (SELECT lang, SUM(len(words)) AS n FROM sentences GROUP BY lang),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM sentences),
counts AS (
    SELECT lang, words[i:i + k - 1] AS p, COUNT(*) AS f
    FROM starts, range(1, 6) AS t(k) WHERE i + k - 1 <= len(words)
    GROUP BY ALL HAVING COUNT(*) >= 100
),
inside AS (
    SELECT DISTINCT c.lang, c.p[i:j] AS p, c.f
    FROM counts c, range(1, 5) AS a(i), range(2, 6) AS b(j)
    WHERE i < j AND j <= len(c.p) AND j - i + 1 < len(c.p)
),
candidates AS (
    SELECT lang, p, f AS a FROM counts c WHERE len(p) > 1
    AND NOT EXISTS (SELECT 1 FROM inside x WHERE x.lang = c.lang AND x.p = c.p AND 100 * x.f >= 100 * c.f)
),
cuts AS (
    SELECT c.lang, c.p, c.a, x.f AS l, y.f AS r, t.n, k,
           (1000 * c.a::HUGEINT * t.n) // (x.f::HUGEINT * y.f) AS score
    FROM candidates c CROSS JOIN range(1, 5) AS s(k)
    JOIN counts x ON x.lang = c.lang AND x.p = c.p[1:k]
    JOIN counts y ON y.lang = c.lang AND y.p = c.p[k + 1:]
    JOIN totals t ON t.lang = c.lang
    WHERE k < len(c.p)
    QUALIFY row_number() OVER (PARTITION BY c.lang, c.p ORDER BY score, k) = 1
)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(p, ' ')) AS INTEGER) AS rank,
       array_to_string(p, ' ') AS phrase, a, l, r, CAST(n AS BIGINT) AS n, CAST(score AS BIGINT) AS score
FROM cuts
QUALIFY rank <= 2000"""
