"""Reference SQL (DuckDB dialect) for the feed-file selection job."""

SELECT_FEED_FILES_SQL = r"""
WITH l AS (SELECT regexp_extract(line, '(\S+)\s*$', 1) AS url FROM feed_manifest
           WHERE contains(line, 'export.CSV.zip')),
u AS (SELECT url, substr(regexp_extract(url, '[^/]*$', 0), 1, 8) AS file_date FROM l WHERE url <> '')
SELECT url, file_date FROM u WHERE regexp_full_match(file_date, '[0-9]+') AND file_date >= '20240102'
"""
