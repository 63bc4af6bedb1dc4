"""Brute-force DuckDB reference queries for the corpus plans that have exact results."""

# Compare every pair that shares a shingle, then propagate ids along edges until convergence.
NEAR_DUPLICATES = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), shingled AS (
    SELECT DISTINCT doc_id, unnest(
        [array_to_string(words[i:i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]
    ) AS shingle
    FROM worded WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n_shingles
    FROM documents LEFT JOIN shingled USING (doc_id) GROUP BY doc_id
), overlapping AS (
    SELECT a.doc_id AS here, b.doc_id AS there, count(*) AS shared
    FROM shingled a JOIN shingled b USING (shingle) GROUP BY ALL
), links AS (
    SELECT here, there
    FROM overlapping JOIN sizes a ON a.doc_id = here JOIN sizes b ON b.doc_id = there
    WHERE 100 * shared >= 85 * (a.n_shingles + b.n_shingles - shared)
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION
    SELECT doc_id, there FROM reached JOIN links ON here = other
)
SELECT doc_id, n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM sizes JOIN reached USING (doc_id) GROUP BY doc_id, n_shingles
"""

# Base32-encode the digest by converting every five hex digits to four base32 characters.
WARC_ROUND_TRIP = """
WITH digested AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha1(coalesce(html, '')) AS hex,
           nullif(min(page_id) OVER (PARTITION BY coalesce(html, '')), page_id) AS refers_to
    FROM pages
)
SELECT page_id, payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[
               1 + ((('0x' || substr(hex, 1 + 5 * (i // 4), 5))::BIGINT >> (15 - 5 * (i % 4))) & 31)
           ] FOR i IN range(32)
       ], '') AS payload_digest,
       if(refers_to IS NULL, 'response', 'revisit') AS record_type, refers_to,
       NULL::VARCHAR AS fault
FROM digested
"""
