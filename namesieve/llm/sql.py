"""DuckDB SQL reference implementations of two queries, used in tests to verify the Spark jobs."""

TOP_INNER_PRODUCTS_SQL = """
WITH quantised AS (
    SELECT vec_id, list_transform(embedding, lambda x: floor(256 * x::DOUBLE)) AS vector
    FROM embeddings
    WHERE len(embedding) > 0
      AND len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
), scored AS (
    SELECT asked.vec_id AS query_id, offered.vec_id,
           list_inner_product(asked.vector, offered.vector)::BIGINT AS score
    FROM quantised asked JOIN quantised offered ON asked.vec_id <> offered.vec_id
    WHERE asked.vec_id % 50 = 0
)
SELECT query_id,
       row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scored
QUALIFY rank <= 5
"""

LINE_DEDUP_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(text, chr(10)) AS contents FROM documents
), lines AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY doc_id, line) AS place,
           list_distinct(regexp_extract_all(content, '[^\x20\x09-\x0D]+')) AS words
    FROM (
        SELECT doc_id, unnest(contents) AS content, generate_subscripts(contents, 1) - 1 AS line
        FROM split
    )
), members AS MATERIALIZED (
    SELECT place, len(words) AS size, unnest(words) AS word FROM lines
), repeats AS (
    SELECT DISTINCT later.place, true AS is_removed
    FROM members later JOIN members earlier
      ON later.word = earlier.word AND later.place > earlier.place
    WHERE 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, later.size, earlier.place, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), cleaned AS (
    SELECT doc_id,
           coalesce(string_agg(content, chr(10) ORDER BY line) FILTER (is_removed IS NULL), '')
               AS rest,
           count(*) AS n_lines,
           count(is_removed) AS n_removed,
           list(line::INT ORDER BY line) FILTER (is_removed) AS removed_lines
    FROM lines LEFT JOIN repeats USING (place)
    GROUP BY doc_id
)
SELECT doc_id, rest AS text, lang, source, n_chars, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_removed, 0) AS n_removed, coalesce(removed_lines, []) AS removed_lines
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
