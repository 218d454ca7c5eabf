"""Exact DuckDB SQL reference implementations of the corpus queries, for testing on small tables."""

_WORDS_TEMPLATE = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_TEXT = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

NEAR_DUPLICATE_DOCUMENTS = f"""
    WITH RECURSIVE words AS (SELECT doc_id, {_WORDS_TEMPLATE.format(_LOWER_TEXT)} AS w FROM documents),
    sets AS (
        SELECT doc_id, CASE WHEN len(w) < 2 THEN w
            ELSE list_distinct([p[1] || ' ' || p[2] FOR p IN list_zip(w[:-2], w[2:])]) END AS s
        FROM words
    ), shingles AS (SELECT doc_id, len(s) AS size, unnest(s) AS shingle FROM sets),
    links AS (
        SELECT a.doc_id, b.doc_id AS other FROM shingles a JOIN shingles b USING (shingle)
        GROUP BY a.doc_id, b.doc_id, a.size, b.size
        HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
    ), reached(doc_id, other) AS (
        SELECT doc_id, doc_id FROM documents
        UNION SELECT r.doc_id, l.other FROM reached r JOIN links l ON l.doc_id = r.other
    )
    SELECT doc_id, any_value(len(s)) AS n_shingles, min(other) AS component_id,
        doc_id = min(other) AS kept
    FROM sets JOIN reached USING (doc_id) GROUP BY doc_id
"""

NEAR_DUPLICATE_EMBEDDINGS = """
    WITH RECURSIVE usable AS (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
            AND len([x FOR x IN embedding IF x != 0]) > 0
    ), links AS (
        SELECT a.vec_id, b.vec_id AS other FROM usable a JOIN usable b ON a.vec_id != b.vec_id
        WHERE CASE WHEN len(a.v) = len(b.v) THEN list_cosine_similarity(a.v, b.v) >= 0.9 END
    ), reached(vec_id, other) AS (
        SELECT vec_id, vec_id FROM embeddings
        UNION SELECT r.vec_id, l.other FROM reached r JOIN links l ON l.vec_id = r.other
    )
    SELECT vec_id, (SELECT count(*) FROM links l WHERE l.vec_id = r.vec_id) AS n_links,
        min(other) AS component_id, vec_id = min(other) AS kept
    FROM reached r GROUP BY vec_id
"""

WORDS_AFTER_PASSAGE_REMOVAL = f"""
    WITH lists AS (SELECT doc_id, {_WORDS_TEMPLATE.format("text")} AS w FROM documents),
    words AS (SELECT doc_id, unnest(w) AS word, generate_subscripts(w, 1) AS place FROM lists),
    windows AS (
        SELECT *, CASE WHEN count(*) OVER ahead = 50
            THEN md5(string_agg(word, ' ') OVER ahead) END AS passage
        FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING
        )
    ), repeats AS (
        SELECT *, passage IS NOT NULL AND doc_id > min(doc_id) OVER (PARTITION BY passage) AS later
        FROM windows
    ), judged AS (
        SELECT *,
            bool_or(later) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed
        FROM repeats
    )
    SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
        sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), ''))
            AS kept_sha256
    FROM documents LEFT JOIN judged USING (doc_id) GROUP BY doc_id
"""

# DuckDB has no CRC-32, so this query needs a ``folds`` table with ``doc_id`` and ``held_out``.
WORD_FREQUENCY_SCORES = f"""
    WITH tokens AS (
        SELECT doc_id, held_out, unnest(list_append({_WORDS_TEMPLATE.format(_LOWER_TEXT)}, ' ')) AS token
        FROM documents JOIN folds USING (doc_id)
    ), counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals GROUP BY doc_id, held_out, n
"""
