WITH docs AS MATERIALIZED {document_words},
placed AS MATERIALIZED (SELECT document, unnest(words) AS word, unnest(range(len(words))) AS place FROM docs),
repeated AS (
  SELECT document, place AS start FROM (
    SELECT document, place, count(*) OVER ahead AS words, md5_number(string_agg(word, ' ') OVER ahead) AS passage
    FROM placed WINDOW ahead AS (PARTITION BY document ORDER BY place ROWS BETWEEN CURRENT ROW AND 34 FOLLOWING))
  WHERE words = 35 QUALIFY count(*) OVER (PARTITION BY passage) > 1),
removed AS (SELECT DISTINCT document, start + step AS place FROM repeated, range(35) AS steps(step)),
kept AS (
  SELECT document, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS kept_text
  FROM placed ANTI JOIN removed USING (document, place) GROUP BY document)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
       sha256(coalesce(kept_text, '')) AS kept_sha256
FROM docs LEFT JOIN kept USING (document)
