-- DuckDB: the measurements that the base quality rules rest on, and their verdict.
WITH split AS (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS text,
        regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(coalesce(text, ''), chr(10)), lambda line: regexp_matches(line, '[^\x20\x09-\x0D]')) AS lines
    FROM documents
), placed AS (
    SELECT row_no, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT row_no, place,
        word || ' ' || lead(word, 1) OVER later || ' ' || lead(word, 2) OVER later || ' '
            || lead(word, 3) OVER later || ' ' || lead(word, 4) OVER later AS content
    FROM placed WINDOW later AS (PARTITION BY row_no ORDER BY place)
), repeated AS (
    SELECT row_no, place FROM windows WHERE content IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY row_no, content) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place + step) AS words FROM repeated, range(5) AS steps(step) GROUP BY row_no
)
SELECT doc_id, len(split.words) AS n_words,
    length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(covered.words, 0) AS n_repeat_words,
    n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN covered USING (row_no)
