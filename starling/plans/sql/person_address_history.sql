-- person_address_history: runs of a person's orders from one zip, in purchase order.
WITH lived AS (
  SELECT c.customer_unique_id AS person, c.customer_zip_code_prefix AS zip,
         o.order_purchase_timestamp AS bought, o.customer_id,
         row_number() OVER (PARTITION BY person ORDER BY bought, o.customer_id)
         - row_number() OVER (PARTITION BY person, zip ORDER BY bought, o.customer_id) AS run
  FROM (SELECT * FROM {{stage_orders}}
        QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id) = 1) o
  JOIN {{stage_customers}} c ON c.customer_id = o.customer_id),
periods AS (
  SELECT person, zip, run, min(bought) AS valid_from, min((bought, customer_id)) AS first_order,
         count(*) AS orders
  FROM lived GROUP BY person, zip, run)
SELECT person AS customer_unique_id,
       CAST(row_number() OVER w AS INTEGER) AS period, zip, valid_from,
       lead(valid_from) OVER w AS valid_to, orders
FROM periods WINDOW w AS (PARTITION BY person ORDER BY first_order)
