"""DuckDB SQL for the text feature queries that have exact results."""

_SPACE = r"[ \t\n\x0B\f\r]"

TOKENIZE_DESCRIPTIONS = f"""
SELECT book_id,
    CASE WHEN coalesce(description, '') = '' THEN ['']
        WHEN trimmed = '' THEN []
        ELSE string_split(regexp_replace(lower(trimmed), '{_SPACE}', ' ', 'g'), ' ') END AS tokens,
    len(tokens)::INT AS token_count
FROM (SELECT *, regexp_replace(description, '{_SPACE}+$', '') AS trimmed FROM books)
"""

INDEX_CATEGORY_LABELS = """
SELECT book_id, categories, label
FROM books LEFT JOIN (
    SELECT categories, (row_number() OVER (ORDER BY count(*) DESC, categories) - 1)::DOUBLE AS label
    FROM books WHERE categories IS NOT NULL GROUP BY categories) USING (categories)
"""

CATEGORY_KEYWORD_RULES = r"""
WITH uses AS (
    SELECT unnest(list_distinct(regexp_extract_all(description, '[^\x00-\x40\x5B-\x60\x7B-\x7F]{4,}'))) AS keyword,
        categories AS category
    FROM books WHERE categories <> ''),
votes AS (
    SELECT keyword, category, count(*) AS agreeing, (sum(count(*)) OVER (PARTITION BY keyword))::BIGINT AS examples
    FROM uses GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY agreeing / (examples + 1) DESC, keyword) - 1 AS priority, *
FROM votes WHERE agreeing >= 3 AND 2 * agreeing > examples
"""

CATEGORIZE_BOOKS_BY_RULES = f"""
SELECT book_id, categories, priority, keyword, category
FROM books LEFT JOIN ({CATEGORY_KEYWORD_RULES}) ON contains(description, keyword)
QUALIFY row_number() OVER (PARTITION BY book_id ORDER BY priority) = 1
"""
