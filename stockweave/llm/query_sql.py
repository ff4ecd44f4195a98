"""Brute-force DuckDB SQL reference implementations of selected queries, intended for small tables."""


def _connected_components_sql(ids_query: str) -> str:
    """Build CTEs mapping each ``id`` from ``ids_query`` to its ``component_id`` over ``links(a, b)``."""
    return f"""
        reachable(id, other) AS (
            SELECT id, id FROM ({ids_query}) nodes(id)
            UNION
            SELECT id, b FROM reachable JOIN links ON other = a
        ),
        components AS (SELECT id, min(other) AS component_id FROM reachable GROUP BY id)"""


EMBEDDING_DUPLICATES_SQL = f"""
    WITH RECURSIVE
        links(a, b) AS (
            SELECT x.vec_id, y.vec_id
            FROM embeddings x JOIN embeddings y ON x.vec_id <> y.vec_id
            WHERE list_cosine_similarity(x.embedding::DOUBLE[], y.embedding::DOUBLE[]) >= 0.95
        ),
        {_connected_components_sql("SELECT vec_id FROM embeddings")}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links,
           component_id, id = component_id AS kept
    FROM components
"""

NEAR_DUPLICATES_SQL = rf"""
    WITH RECURSIVE
        lowered AS (
            SELECT doc_id, translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
            FROM documents
        ),
        worded AS (SELECT doc_id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered),
        shingles AS (
            SELECT DISTINCT doc_id, unnest([words[i : i + 3] FOR i IN range(1, greatest(len(words) - 2, 2))])
                   AS shingle
            FROM worded WHERE len(words) > 0
        ),
        sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS size FROM shingles),
        links(a, b) AS (
            SELECT x.doc_id, y.doc_id FROM sized x JOIN sized y USING (shingle)
            GROUP BY x.doc_id, y.doc_id, x.size, y.size
            HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
        ),
        {_connected_components_sql("SELECT doc_id FROM documents")}
    SELECT id AS doc_id, (SELECT count(*) FROM shingles WHERE shingles.doc_id = id) AS n_shingles,
           component_id, id = component_id AS kept
    FROM components
"""

BENCHMARK_CONTAMINATION_SQL = r"""
    WITH texts AS (
            SELECT true AS is_item, item_id AS id, text FROM benchmark
            UNION ALL
            SELECT false, doc_id, text FROM documents
        ),
        worded AS (SELECT *, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM texts),
        widths AS (SELECT DISTINCT least(len(words), 5) AS width FROM worded WHERE is_item AND width > 0),
        shingles AS (
            SELECT DISTINCT is_item, id,
                   unnest([words[i : i + width - 1] FOR i IN range(1, len(words) - width + 2)]) AS shingle
            FROM worded JOIN widths ON NOT is_item OR width = least(len(words), 5)
        ),
        items AS (SELECT *, count(*) OVER (PARTITION BY id) AS size FROM shingles WHERE is_item),
        matches AS (
            SELECT d.id AS doc_id, count(*) / size AS share
            FROM shingles d JOIN items USING (shingle) WHERE NOT d.is_item
            GROUP BY d.id, items.id, size HAVING 5 * count(*) >= 4 * size
        )
    SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items,
           coalesce(max(share), 0) AS containment
    FROM documents LEFT JOIN matches USING (doc_id)
    GROUP BY doc_id
"""
