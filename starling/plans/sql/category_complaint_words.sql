-- category_complaint_words: words of low reviews per category and how much more often than usual.
WITH judged AS (
  SELECT DISTINCT r.review_id, p.category, r.review_score <= 2 AS low,
         lower(r.review_comment_message) AS message
  FROM {{stage_order_reviews}} r
  JOIN {{load_item_sale_fact}} f ON f.order_id = r.order_id
  JOIN {{load_current_product_dim}} p ON p.durable_product_key = f.durable_product_key
  WHERE r.review_score IS NOT NULL AND r.review_comment_message IS NOT NULL),
totals AS (
  SELECT category, count(*) FILTER (low) / count(*) AS share FROM judged GROUP BY category),
words AS (
  SELECT category, low,
         unnest(list_distinct(regexp_extract_all(message, '[\p{L}\p{M}]+'))) AS word
  FROM judged)
SELECT w.category, w.word, count(*) FILTER (low) AS low_reviews, count(*) AS reviews,
       count(*) FILTER (low) / count(*) / any_value(t.share) AS lift
FROM words w JOIN totals t ON t.category IS NOT DISTINCT FROM w.category
GROUP BY w.category, w.word HAVING count(*) FILTER (low) > 0
