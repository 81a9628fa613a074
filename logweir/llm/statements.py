"""DuckDB reference queries for some of `logweir.llm.trials`. Tests compare the Spark results against them."""

URL_VERDICTS_SQL = """
WITH rules (host, path, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
           ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
"""

TEXT_STATISTICS_SQL = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS body, regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest([{'start': n, 'phrase': array_to_string(words[n : n + 4], ' ')}
                           FOR n IN range(1, len(words) - 3)], recursive := true)
    FROM texts
), repeated AS (
    SELECT doc_id, start FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, phrase) > 1
), covered AS (
    SELECT doc_id, count(DISTINCT start + step) AS words_covered FROM repeated, range(5) steps (step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, length(coalesce(array_to_string(words, ''), '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(words_covered, 0) AS n_repeat_words, n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts LEFT JOIN covered USING (doc_id)
"""

PAGE_RECORDS_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       CASE WHEN page_id = min(page_id) OVER copies THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(min(page_id) OVER copies, page_id) AS refers_to
FROM pages WINDOW copies AS (PARTITION BY coalesce(html, ''))
"""
