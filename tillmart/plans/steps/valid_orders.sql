SELECT o.*, purchase_date FROM silver_orders o JOIN order_terms USING (order_id) WHERE is_valid
