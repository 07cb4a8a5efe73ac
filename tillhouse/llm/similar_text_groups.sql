WITH RECURSIVE docs AS MATERIALIZED (
  SELECT document, doc_id,
         [translate(word, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') FOR word IN words] AS words
  FROM {document_words}),
shingles AS MATERIALIZED (
  SELECT DISTINCT document, array_to_string(words[start:start + 4], ' ') AS shingle
  FROM docs, unnest(range(1, greatest(len(words) - 3, 2))) AS starts(start) WHERE len(words) > 0),
sizes AS (SELECT document, count(*) AS size FROM shingles GROUP BY document),
links AS (
  SELECT a, b FROM (
    SELECT one.document AS a, other.document AS b, count(*) AS common
    FROM shingles AS one JOIN shingles AS other USING (shingle) GROUP BY ALL)
  JOIN sizes AS one ON one.document = a JOIN sizes AS other ON other.document = b
  WHERE 100 * common >= 75 * (one.size + other.size - common)),
reached AS (
  SELECT document, doc_id AS id FROM docs UNION SELECT b, id FROM reached JOIN links ON a = document)
SELECT doc_id, coalesce(size, 0) AS n_shingles, component_id, doc_id IS NOT DISTINCT FROM component_id AS kept
FROM docs LEFT JOIN sizes USING (document)
JOIN (SELECT document, min(id) AS component_id FROM reached GROUP BY document) USING (document)
