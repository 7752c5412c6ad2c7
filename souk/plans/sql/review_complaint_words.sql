WITH r AS (
  SELECT row_number() OVER () AS n, review_score, nfc_normalize(concat_ws(chr(10), review_comment_title, review_comment_message)) AS comment FROM review_rows
  WHERE review_score BETWEEN 1 AND 5 AND (review_comment_title IS NOT NULL OR review_comment_message IS NOT NULL)),
w AS (SELECT DISTINCT n, review_score, nfc_normalize(lower(unnest(regexp_extract_all(comment, '\p{L}[\p{L}\p{M}]*')))) AS word FROM r)
SELECT word, count(*) AS review_count, count(*) FILTER (WHERE review_score <= 2) AS negative_count,
       CAST(floor(sum(review_score) * 100 / count(*) + 0.5) / 100 AS DECIMAL(18,2)) AS average_score,
       count(*) FILTER (WHERE review_score <= 2) / count(*) / nullif((SELECT avg(CAST(review_score <= 2 AS INT)) FROM r), 0) AS lift
FROM w GROUP BY word
