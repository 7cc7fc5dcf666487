-- Distinct stop words, compared exactly, written for DuckDB.
SELECT DISTINCT word FROM stopwords
