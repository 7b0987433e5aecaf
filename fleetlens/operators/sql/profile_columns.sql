-- Per column of each source table: type, NULLs, NULL share, exact distinct count, sample value.
SELECT 'shipments' AS table_name, 'order_id' AS column_name, 'bigint' AS data_type,
       count(*) FILTER (WHERE order_id IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE order_id IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT order_id) AS distinct_count,
       (SELECT CAST(order_id AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'order_date' AS column_name, 'timestamp_ntz' AS data_type,
       count(*) FILTER (WHERE order_date IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE order_date IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT order_date) AS distinct_count,
       (SELECT CAST(order_date AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'actual_delivery_date' AS column_name, 'timestamp_ntz' AS data_type,
       count(*) FILTER (WHERE actual_delivery_date IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE actual_delivery_date IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT actual_delivery_date) AS distinct_count,
       (SELECT CAST(actual_delivery_date AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'order_status' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE order_status IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE order_status IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT order_status) AS distinct_count,
       (SELECT CAST(order_status AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'hub_name' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE hub_name IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE hub_name IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT hub_name) AS distinct_count,
       (SELECT CAST(hub_name AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'driver_id' AS column_name, 'bigint' AS data_type,
       count(*) FILTER (WHERE driver_id IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE driver_id IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT driver_id) AS distinct_count,
       (SELECT CAST(driver_id AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'driver_name' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE driver_name IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE driver_name IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT driver_name) AS distinct_count,
       (SELECT CAST(driver_name AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'vehicle_code' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE vehicle_code IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE vehicle_code IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT vehicle_code) AS distinct_count,
       (SELECT CAST(vehicle_code AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'vehicle_type' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE vehicle_type IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE vehicle_type IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT vehicle_type) AS distinct_count,
       (SELECT CAST(vehicle_type AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'is_delayed' AS column_name, 'boolean' AS data_type,
       count(*) FILTER (WHERE is_delayed IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE is_delayed IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT is_delayed) AS distinct_count,
       (SELECT CAST(is_delayed AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'is_on_time' AS column_name, 'boolean' AS data_type,
       count(*) FILTER (WHERE is_on_time IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE is_on_time IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT is_on_time) AS distinct_count,
       (SELECT CAST(is_on_time AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'delay_reason' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE delay_reason IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE delay_reason IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT delay_reason) AS distinct_count,
       (SELECT CAST(delay_reason AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'csat' AS column_name, 'int' AS data_type,
       count(*) FILTER (WHERE csat IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE csat IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT csat) AS distinct_count,
       (SELECT CAST(csat AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'delivery_hrs' AS column_name, 'double' AS data_type,
       count(*) FILTER (WHERE delivery_hrs IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE delivery_hrs IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT delivery_hrs) AS distinct_count,
       (SELECT CAST(delivery_hrs AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'shipments' AS table_name, 'hub_processing_hrs' AS column_name, 'double' AS data_type,
       count(*) FILTER (WHERE hub_processing_hrs IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE hub_processing_hrs IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT hub_processing_hrs) AS distinct_count,
       (SELECT CAST(hub_processing_hrs AS VARCHAR) FROM shipments ORDER BY order_id LIMIT 1) AS sample_value
FROM shipments
UNION ALL
SELECT 'couriers' AS table_name, 'driver_id' AS column_name, 'bigint' AS data_type,
       count(*) FILTER (WHERE driver_id IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE driver_id IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT driver_id) AS distinct_count,
       (SELECT CAST(driver_id AS VARCHAR) FROM couriers ORDER BY driver_id LIMIT 1) AS sample_value
FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'driver_name' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE driver_name IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE driver_name IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT driver_name) AS distinct_count,
       (SELECT CAST(driver_name AS VARCHAR) FROM couriers ORDER BY driver_id LIMIT 1) AS sample_value
FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'employment_type' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE employment_type IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE employment_type IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT employment_type) AS distinct_count,
       (SELECT CAST(employment_type AS VARCHAR) FROM couriers ORDER BY driver_id LIMIT 1) AS sample_value
FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'hire_date' AS column_name, 'date' AS data_type,
       count(*) FILTER (WHERE hire_date IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE hire_date IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT hire_date) AS distinct_count,
       (SELECT CAST(hire_date AS VARCHAR) FROM couriers ORDER BY driver_id LIMIT 1) AS sample_value
FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'experience_yrs' AS column_name, 'int' AS data_type,
       count(*) FILTER (WHERE experience_yrs IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE experience_yrs IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT experience_yrs) AS distinct_count,
       (SELECT CAST(experience_yrs AS VARCHAR) FROM couriers ORDER BY driver_id LIMIT 1) AS sample_value
FROM couriers
UNION ALL
SELECT 'couriers' AS table_name, 'perf_rating' AS column_name, 'int' AS data_type,
       count(*) FILTER (WHERE perf_rating IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE perf_rating IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT perf_rating) AS distinct_count,
       (SELECT CAST(perf_rating AS VARCHAR) FROM couriers ORDER BY driver_id LIMIT 1) AS sample_value
FROM couriers
UNION ALL
SELECT 'depots' AS table_name, 'hub_id' AS column_name, 'bigint' AS data_type,
       count(*) FILTER (WHERE hub_id IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE hub_id IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT hub_id) AS distinct_count,
       (SELECT CAST(hub_id AS VARCHAR) FROM depots ORDER BY hub_id LIMIT 1) AS sample_value
FROM depots
UNION ALL
SELECT 'depots' AS table_name, 'hub_name' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE hub_name IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE hub_name IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT hub_name) AS distinct_count,
       (SELECT CAST(hub_name AS VARCHAR) FROM depots ORDER BY hub_id LIMIT 1) AS sample_value
FROM depots
UNION ALL
SELECT 'depots' AS table_name, 'hub_capacity' AS column_name, 'int' AS data_type,
       count(*) FILTER (WHERE hub_capacity IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE hub_capacity IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT hub_capacity) AS distinct_count,
       (SELECT CAST(hub_capacity AS VARCHAR) FROM depots ORDER BY hub_id LIMIT 1) AS sample_value
FROM depots
UNION ALL
SELECT 'fleet_units' AS table_name, 'vehicle_id' AS column_name, 'bigint' AS data_type,
       count(*) FILTER (WHERE vehicle_id IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE vehicle_id IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT vehicle_id) AS distinct_count,
       (SELECT CAST(vehicle_id AS VARCHAR) FROM fleet_units ORDER BY vehicle_id LIMIT 1) AS sample_value
FROM fleet_units
UNION ALL
SELECT 'fleet_units' AS table_name, 'vehicle_code' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE vehicle_code IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE vehicle_code IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT vehicle_code) AS distinct_count,
       (SELECT CAST(vehicle_code AS VARCHAR) FROM fleet_units ORDER BY vehicle_id LIMIT 1) AS sample_value
FROM fleet_units
UNION ALL
SELECT 'fleet_units' AS table_name, 'vehicle_model' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE vehicle_model IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE vehicle_model IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT vehicle_model) AS distinct_count,
       (SELECT CAST(vehicle_model AS VARCHAR) FROM fleet_units ORDER BY vehicle_id LIMIT 1) AS sample_value
FROM fleet_units
UNION ALL
SELECT 'fleet_units' AS table_name, 'vehicle_status' AS column_name, 'string' AS data_type,
       count(*) FILTER (WHERE vehicle_status IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE vehicle_status IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT vehicle_status) AS distinct_count,
       (SELECT CAST(vehicle_status AS VARCHAR) FROM fleet_units ORDER BY vehicle_id LIMIT 1) AS sample_value
FROM fleet_units
UNION ALL
SELECT 'fleet_units' AS table_name, 'purchase_date' AS column_name, 'date' AS data_type,
       count(*) FILTER (WHERE purchase_date IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE purchase_date IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT purchase_date) AS distinct_count,
       (SELECT CAST(purchase_date AS VARCHAR) FROM fleet_units ORDER BY vehicle_id LIMIT 1) AS sample_value
FROM fleet_units
UNION ALL
SELECT 'fleet_units' AS table_name, 'breakdowns' AS column_name, 'int' AS data_type,
       count(*) FILTER (WHERE breakdowns IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE breakdowns IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT breakdowns) AS distinct_count,
       (SELECT CAST(breakdowns AS VARCHAR) FROM fleet_units ORDER BY vehicle_id LIMIT 1) AS sample_value
FROM fleet_units
UNION ALL
SELECT 'fleet_units' AS table_name, 'maintenance_alert' AS column_name, 'int' AS data_type,
       count(*) FILTER (WHERE maintenance_alert IS NULL) AS null_count,
       round_even(count(*) FILTER (WHERE maintenance_alert IS NULL) / count(*) * 100 * 100, 0) / 100 AS null_pct,
       count(DISTINCT maintenance_alert) AS distinct_count,
       (SELECT CAST(maintenance_alert AS VARCHAR) FROM fleet_units ORDER BY vehicle_id LIMIT 1) AS sample_value
FROM fleet_units
