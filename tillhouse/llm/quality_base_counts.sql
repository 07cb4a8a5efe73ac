WITH docs AS MATERIALIZED {document_words},
placed AS (SELECT document, unnest(words) AS word, unnest(range(len(words))) AS start FROM docs),
phrases AS (
  SELECT document, start FROM (
    SELECT *, lead(word) OVER onwards AS second, lead(word, 2) OVER onwards AS third FROM placed
    WINDOW onwards AS (PARTITION BY document ORDER BY start))
  WHERE third IS NOT NULL QUALIFY count(*) OVER (PARTITION BY document, word, second, third) > 1),
repeats AS (
  SELECT document, count(DISTINCT start + step) AS words FROM phrases, range(3) AS steps(step) GROUP BY document),
counted AS (
  SELECT docs.*, coalesce(repeats.words, 0) AS n_repeat_words,
         [line FOR line IN string_split(text, chr(10)) IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
  FROM docs LEFT JOIN repeats USING (document))
SELECT doc_id, len(words) AS n_words, length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols, len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       n_repeat_words, n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM counted
