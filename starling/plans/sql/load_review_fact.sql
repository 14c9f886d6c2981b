-- load_review_fact: every staged review with its buyer's keys, stamps as keys and cleaned text.
WITH blanks AS (
  SELECT array_to_string([chr(CAST(c AS INTEGER)) FOR c IN list_concat(
    range(9, 14), range(28, 33), [133, 160, 5760], range(8192, 8203),
    [8232, 8233, 8239, 8287, 12288])], '') AS chars),
reviews AS (
  SELECT r.*,
    trim(regexp_replace(regexp_replace(review_comment_title, '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]+', '', 'g'), '["\r\n\t]', ' ', 'g'), chars) AS title,
    trim(regexp_replace(regexp_replace(review_comment_message, '[\x{24C2}-\x{1F251}\x{1F300}-\x{1F64F}\x{1F680}-\x{1F6FF}]+', '', 'g'), '["\r\n\t]', ' ', 'g'), chars) AS comment
  FROM {{stage_order_reviews}} r CROSS JOIN blanks)
SELECT v.customer_key, v.durable_customer_key,
       CAST(r.review_creation_date AS DATE) AS creation_date_key,
       strftime(r.review_creation_date, '%H:%M:00') AS creation_time_key,
       CAST(r.review_answer_timestamp AS DATE) AS answer_date_key,
       strftime(r.review_answer_timestamp, '%H:%M:00') AS answer_time_key,
       r.review_id, r.order_id, r.review_score, nullif(r.title, '') AS title,
       nullif(r.comment, '') AS comment,
       CAST(date_diff('day', CAST(r.review_creation_date AS DATE),
                      CAST(r.review_answer_timestamp AS DATE)) AS INTEGER) AS creation_answer_lag
FROM reviews r
JOIN (SELECT * FROM {{stage_orders}}
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id) = 1) o
  ON o.order_id = r.order_id
JOIN {{load_all_customer_dim}} v ON v.customer_id = o.customer_id AND v.current_flag = 'is_current'
