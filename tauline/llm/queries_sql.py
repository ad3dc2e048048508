"""DuckDB reference SQL for the corpus queries with exact results. These use brute force, so keep tables small."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

# Connected components: label each node of the symmetric edge table ``links (a, b)`` with its smallest reachable id.
_COMPONENTS_CTE = """
    reached(a, b) AS (
        SELECT a, a FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a
    ),
    components AS (SELECT a, min(b) AS smallest FROM reached GROUP BY a)
"""

REPEATED_PASSAGES = """
    WITH texts AS (SELECT doc_id, encode(coalesce(text, '')) AS bytes, octet_length(bytes) AS n_bytes FROM documents),
    windows AS (
        SELECT doc_id, unnest(range(n_bytes - 399)) AS start,
               unnest(list_transform(range(n_bytes - 399), lambda i: md5(bytes[i + 1:i + 400]))) AS digest
        FROM texts
    ),
    cuts AS (
        SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY digest) > 1
        UNION ALL SELECT doc_id, n_bytes FROM texts
    ),
    gaps AS (SELECT *, lag(start + 400) OVER (PARTITION BY doc_id ORDER BY start) AS last_end FROM cuts),
    kept AS (
        SELECT doc_id, n_bytes, start, bytes[coalesce(last_end, 0) + 1:start] AS part
        FROM gaps JOIN texts USING (doc_id) WHERE last_end IS NULL OR last_end < start
    )
    SELECT doc_id, n_bytes, CAST(n_bytes - sum(octet_length(part)) AS BIGINT) AS n_removed,
           count(*) FILTER (start < n_bytes) AS n_spans,
           sha256(unhex(string_agg(hex(part), '' ORDER BY start))) AS kept_sha256
    FROM kept GROUP BY doc_id, n_bytes
"""

SIMILAR_DOCUMENTS = rf"""
    WITH RECURSIVE words AS (
        SELECT doc_id,
               regexp_extract_all(translate(text, '{ascii_uppercase}', '{ascii_lowercase}'), '[^\x20\x09-\x0D]+') AS w
        FROM documents
    ),
    shingles AS (
        SELECT DISTINCT doc_id, unnest(list_transform(range(greatest(len(w) - 2, 1)), lambda i: w[i + 1:i + 3])) AS s
        FROM words WHERE len(w) > 0
    ),
    sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
    links AS (
        SELECT x.doc_id AS a, y.doc_id AS b FROM sized x JOIN sized y USING (s)
        GROUP BY a, b, x.size, y.size HAVING 100 * count(*) >= 90 * (x.size + y.size - count(*))
    ),
    {_COMPONENTS_CTE}
    SELECT doc_id, count(s) AS n_shingles, coalesce(min(smallest), doc_id) AS component_id
    FROM documents LEFT JOIN shingles USING (doc_id) LEFT JOIN components ON a = doc_id GROUP BY doc_id
"""

DUPLICATE_EMBEDDINGS = f"""
    WITH RECURSIVE usable AS MATERIALIZED (
        SELECT vec_id, label, CAST(embedding AS DOUBLE[]) AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
          AND len(list_filter(embedding, lambda x: x != 0)) > 0
    ),
    links AS (
        SELECT x.vec_id AS a, y.vec_id AS b FROM usable x JOIN usable y ON x.label = y.label AND len(x.v) = len(y.v)
        WHERE x.vec_id != y.vec_id AND list_cosine_similarity(x.v, y.v) >= 0.98
    ),
    {_COMPONENTS_CTE}
    SELECT vec_id, (SELECT count(*) FROM links WHERE links.a = vec_id) AS n_links,
           coalesce(smallest, vec_id) AS component_id, vec_id = component_id AS kept
    FROM embeddings LEFT JOIN components ON a = vec_id
"""
