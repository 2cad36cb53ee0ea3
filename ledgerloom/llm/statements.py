"""DuckDB SQL equivalents of two reports in :mod:`ledgerloom.llm.jobs`, run against the same tables.

The queries score every pair by brute force, so they are only suitable for small corpora.
"""

HARD_NEGATIVES = """
WITH points AS (
    SELECT vec_id,
           CASE WHEN vec_id % 7 = 0 THEN (label::BIGINT + 1) % 10 ELSE label END AS label,
           [floor(256 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE vec_id IS NOT NULL AND label IS NOT NULL
      AND len([x FOR x IN embedding IF x IS NULL OR NOT isfinite(x)]) = 0
), scored AS (
    SELECT anchor.vec_id AS anchor_id, other.vec_id, anchor.label = other.label AS alike,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(anchor.vector, other.vector)]), 0) AS score
    FROM points anchor JOIN points other ON anchor.vec_id <> other.vec_id
    WHERE anchor.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive.vec_id AS positive_id,
       row_number() OVER (PARTITION BY anchor_id, positive.vec_id ORDER BY negative.score DESC, negative.vec_id)::INT
           AS rank,
       negative.vec_id AS negative_id,
       positive.score::BIGINT AS positive_score, negative.score::BIGINT AS negative_score
FROM positives positive JOIN scored negative USING (anchor_id)
WHERE NOT negative.alike AND 100 * negative.score BETWEEN 50 * positive.score AND 95 * positive.score
QUALIFY rank <= 3
"""

RANKED_SEARCH = r"""
WITH texts AS (
    SELECT true AS is_document, doc_id AS id, row_number() OVER () AS doc, text FROM documents
    UNION ALL
    SELECT false, item_id, NULL, text FROM benchmark
), uses AS (
    SELECT is_document, id, doc, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT doc, id AS doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc) AS terms
    FROM uses WHERE is_document GROUP BY doc, id, term
), corpus AS (
    SELECT count(DISTINCT doc) AS all_documents, sum(tf) AS all_terms FROM postings
), weights AS (
    SELECT term, floor(1000 * ln((2 * all_documents + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS weight
    FROM postings, corpus GROUP BY term, all_documents
), scores AS (
    SELECT item_id, doc_id,
           sum(weight * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * terms * all_documents // all_terms)))) AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM uses WHERE NOT is_document)
    JOIN weights USING (term) JOIN postings USING (term), corpus
    GROUP BY item_id, doc, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
       doc_id, score::BIGINT AS score
FROM scores WHERE score > 0
QUALIFY rank <= 50
"""
