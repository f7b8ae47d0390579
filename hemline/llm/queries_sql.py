"""DuckDB reference queries that tests compare with the URL and quality-rule reports."""

URL_VERDICTS_SQL = """
WITH rules(domain, prefix, verdict) AS (
    VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'),
           ('example.org', '/en/1', 'block'), ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parsed AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, arg_max(domain || prefix, length(domain || prefix)) AS rule,
       coalesce(arg_max(verdict, length(domain || prefix)), 'allow') AS verdict
FROM parsed LEFT JOIN rules ON ends_with('.' || host, '.' || domain) AND starts_with(path, prefix)
GROUP BY page_id, host, path
"""

# The quality-rule report without ``kept``, which depends on additional rules.
BASE_RULE_COUNTS_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS body,
           regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
           [line FOR line IN string_split(body, chr(10))
                 IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), repeated AS (
    SELECT doc_id, unnest([place, place + 1, place + 2]) AS word
    FROM (SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
                 unnest(list_zip(words[:-3], words[2:-2], words[3:])) AS three FROM split)
    QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1
)
SELECT doc_id, len(words) AS n_words, length(array_to_string(words, '')) AS word_chars,
       len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(n_repeated, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM split LEFT JOIN (SELECT doc_id, count(DISTINCT word) AS n_repeated FROM repeated GROUP BY ALL)
USING (doc_id)
"""
