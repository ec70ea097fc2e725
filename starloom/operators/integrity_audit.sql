-- Constraint violations of a stored star: one row per (table_name, constraint_name), zeros included.
-- Tables are registered as views named dim_date, dim_customer, dim_seller, dim_product, dim_store,
-- dim_supplier and fact_sales.
WITH
pk_date AS (SELECT sum(n) AS v FROM (SELECT date_key, count(*) AS n FROM dim_date GROUP BY date_key) t WHERE date_key IS NULL OR n > 1),
pk_customer AS (SELECT sum(n) AS v FROM (SELECT customer_id, count(*) AS n FROM dim_customer GROUP BY customer_id) t WHERE customer_id IS NULL OR n > 1),
pk_seller AS (SELECT sum(n) AS v FROM (SELECT seller_id, count(*) AS n FROM dim_seller GROUP BY seller_id) t WHERE seller_id IS NULL OR n > 1),
pk_product AS (SELECT sum(n) AS v FROM (SELECT product_id, count(*) AS n FROM dim_product GROUP BY product_id) t WHERE product_id IS NULL OR n > 1),
pk_store AS (SELECT sum(n) AS v FROM (SELECT store_key, count(*) AS n FROM dim_store GROUP BY store_key) t WHERE store_key IS NULL OR n > 1),
pk_supplier AS (SELECT sum(n) AS v FROM (SELECT supplier_email, count(*) AS n FROM dim_supplier GROUP BY supplier_email) t WHERE supplier_email IS NULL OR n > 1),
pk_fact AS (SELECT sum(n) AS v FROM (SELECT sale_id, count(*) AS n FROM fact_sales GROUP BY sale_id) t WHERE sale_id IS NULL OR n > 1),
date_unique AS (SELECT sum(n) AS v FROM (SELECT full_date, count(*) AS n FROM dim_date WHERE full_date IS NOT NULL GROUP BY full_date) t WHERE n > 1),
date_not_null AS (SELECT count(*) AS v FROM dim_date WHERE full_date IS NULL OR year_num IS NULL OR month_num IS NULL OR day_num IS NULL),
store_width AS (SELECT count(*) AS v FROM dim_store WHERE length(store_key) > 512),
supplier_width AS (SELECT count(*) AS v FROM dim_supplier WHERE length(supplier_email) > 512),
fact_not_null AS (SELECT count(*) AS v FROM fact_sales WHERE date_key IS NULL OR customer_id IS NULL OR seller_id IS NULL
                  OR product_id IS NULL OR store_key IS NULL OR supplier_email IS NULL),
fact_width AS (SELECT count(*) AS v FROM fact_sales WHERE length(store_key) > 512 OR length(supplier_email) > 512),
fk_date AS (SELECT count(*) AS v FROM fact_sales f WHERE f.date_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_date d WHERE d.date_key = f.date_key)),
fk_customer AS (SELECT count(*) AS v FROM fact_sales f WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)),
fk_seller AS (SELECT count(*) AS v FROM fact_sales f WHERE f.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_id = f.seller_id)),
fk_product AS (SELECT count(*) AS v FROM fact_sales f WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)),
fk_store AS (SELECT count(*) AS v FROM fact_sales f WHERE f.store_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_key = f.store_key)),
fk_supplier AS (SELECT count(*) AS v FROM fact_sales f WHERE f.supplier_email IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.supplier_email = f.supplier_email))
SELECT table_name, constraint_name, CAST(coalesce(v, 0) AS BIGINT) AS violations FROM (
  SELECT 'dim_date' AS table_name, 'primary_key' AS constraint_name, v FROM pk_date
  UNION ALL SELECT 'dim_customer', 'primary_key', v FROM pk_customer
  UNION ALL SELECT 'dim_seller', 'primary_key', v FROM pk_seller
  UNION ALL SELECT 'dim_product', 'primary_key', v FROM pk_product
  UNION ALL SELECT 'dim_store', 'primary_key', v FROM pk_store
  UNION ALL SELECT 'dim_supplier', 'primary_key', v FROM pk_supplier
  UNION ALL SELECT 'fact_sales', 'primary_key', v FROM pk_fact
  UNION ALL SELECT 'dim_date', 'full_date_unique', v FROM date_unique
  UNION ALL SELECT 'dim_date', 'not_null', v FROM date_not_null
  UNION ALL SELECT 'dim_store', 'key_width', v FROM store_width
  UNION ALL SELECT 'dim_supplier', 'key_width', v FROM supplier_width
  UNION ALL SELECT 'fact_sales', 'not_null', v FROM fact_not_null
  UNION ALL SELECT 'fact_sales', 'key_width', v FROM fact_width
  UNION ALL SELECT 'fact_sales', 'fk_date', v FROM fk_date
  UNION ALL SELECT 'fact_sales', 'fk_customer', v FROM fk_customer
  UNION ALL SELECT 'fact_sales', 'fk_seller', v FROM fk_seller
  UNION ALL SELECT 'fact_sales', 'fk_product', v FROM fk_product
  UNION ALL SELECT 'fact_sales', 'fk_store', v FROM fk_store
  UNION ALL SELECT 'fact_sales', 'fk_supplier', v FROM fk_supplier
) t
