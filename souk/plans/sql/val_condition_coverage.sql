SELECT 'fact_order -> cond_order' AS relationship_name, (SELECT count(*) FROM fact_order) AS base_rows, (SELECT count(*) FROM cond_order) AS condition_rows, (SELECT count(*) FROM fact_order) - (SELECT count(*) FROM cond_order) AS row_difference
UNION ALL SELECT 'fact_order_item -> cond_order_item', (SELECT count(*) FROM fact_order_item), (SELECT count(*) FROM cond_order_item), (SELECT count(*) FROM fact_order_item) - (SELECT count(*) FROM cond_order_item)
UNION ALL SELECT 'dim_customer -> cond_customer', (SELECT count(*) FROM dim_customer), (SELECT count(*) FROM cond_customer), (SELECT count(*) FROM dim_customer) - (SELECT count(*) FROM cond_customer)
UNION ALL SELECT 'dim_seller -> cond_seller', (SELECT count(*) FROM dim_seller), (SELECT count(*) FROM cond_seller), (SELECT count(*) FROM dim_seller) - (SELECT count(*) FROM cond_seller)
UNION ALL SELECT 'dim_product -> cond_product', (SELECT count(*) FROM dim_product), (SELECT count(*) FROM cond_product), (SELECT count(*) FROM dim_product) - (SELECT count(*) FROM cond_product)
UNION ALL SELECT 'fact_payment -> cond_payment', (SELECT count(*) FROM fact_payment), (SELECT count(*) FROM cond_payment), (SELECT count(*) FROM fact_payment) - (SELECT count(*) FROM cond_payment)
UNION ALL SELECT 'fact_review -> cond_review', (SELECT count(*) FROM fact_review), (SELECT count(*) FROM cond_review), (SELECT count(*) FROM fact_review) - (SELECT count(*) FROM cond_review)
