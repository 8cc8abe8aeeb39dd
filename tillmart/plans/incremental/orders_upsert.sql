WITH offered AS (SELECT * EXCLUDE (update_id, changed_at) FROM latest_orders),
     differing AS (SELECT * FROM offered EXCEPT SELECT * FROM silver_orders)
SELECT *, 'unchanged' AS change_kind FROM silver_orders ANTI JOIN differing USING (order_id)
UNION ALL SELECT *, 'updated' FROM differing SEMI JOIN silver_orders USING (order_id)
UNION ALL SELECT *, 'inserted' FROM differing ANTI JOIN silver_orders USING (order_id)
