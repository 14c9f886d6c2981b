-- load_payment_fact: every payment of a staged order with its keys, split payments included.
SELECT v.customer_key, v.durable_customer_key, i.sale_indicator_key,
       CAST(o.order_purchase_timestamp AS DATE) AS purchase_date_key,
       strftime(o.order_purchase_timestamp, '%H:%M:00') AS purchase_time_key,
       p.order_id, CAST(p.payment_sequential AS INTEGER) AS payment_sequential,
       CAST(p.payment_value AS DECIMAL(12,2)) AS payment_value
FROM (SELECT * FROM {{clean_order_payments}}
      QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential
                                 ORDER BY payment_type, payment_installments, payment_value) = 1) p
JOIN (SELECT * FROM {{stage_orders}}
      QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY customer_id) = 1) o
  ON o.order_id = p.order_id
JOIN {{load_all_customer_dim}} v ON v.customer_id = o.customer_id AND v.current_flag = 'is_current'
JOIN {{populate_sale_indicator_dim}} i
  ON i.order_status = o.order_status AND i.payment_type = p.payment_type
 AND i.payment_sequential = p.payment_sequential
 AND i.payment_installments = p.payment_installments
