-- Orders that break a data-quality rule, one row per rule.
WITH o AS (SELECT DISTINCT * FROM shipments)
SELECT order_id, 'unknown_status' AS rule FROM o WHERE order_status NOT IN ('Delivered', 'Cancelled')
UNION ALL SELECT order_id, 'cancelled_with_delivery' FROM o WHERE order_status = 'Cancelled' AND actual_delivery_date IS NOT NULL
UNION ALL SELECT order_id, 'delivered_without_date' FROM o WHERE order_status = 'Delivered' AND actual_delivery_date IS NULL
UNION ALL SELECT order_id, 'delivered_before_ordered' FROM o WHERE actual_delivery_date < order_date
UNION ALL SELECT order_id, 'delay_without_reason' FROM o WHERE is_delayed AND delay_reason IS NULL
UNION ALL SELECT order_id, 'reason_without_delay' FROM o WHERE NOT is_delayed AND delay_reason IS NOT NULL
UNION ALL SELECT order_id, 'flags_disagree' FROM o WHERE is_delayed = is_on_time
UNION ALL SELECT order_id, 'csat_out_of_range' FROM o WHERE csat < 1 OR csat > 5
