"""DuckDB equivalents of the queries in `llm.queries` that can be expressed in SQL."""

LINE_DEDUP = r"""
WITH lines AS (
    SELECT doc_id, source, line_no, line, trim(line, E' \t\r') AS content
    FROM documents, unnest(string_split(text, E'\n')) WITH ORDINALITY AS parts(line, line_no)
),
boilerplate AS (
    SELECT content FROM lines WHERE content <> ''
    GROUP BY content HAVING count(DISTINCT source) >= 5
),
cleaned AS (
    SELECT doc_id,
        coalesce(string_agg(line, E'\n' ORDER BY line_no) FILTER (b.content IS NULL), '') AS text,
        count(b.content) AS n_lines_removed
    FROM lines LEFT JOIN boilerplate AS b ON lines.content = b.content
    GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN cleaned USING (doc_id)
"""
