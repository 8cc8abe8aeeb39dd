-- The typed payments of all delivered files, and whether their file is the last one with their key.
SELECT f[1] AS order_id, $int(number) AS payment_sequential, $text(kind) AS payment_type,
       $int(installments) AS payment_installments, $money(amount) AS payment_value, arrived_at, file_name,
       rank() OVER (PARTITION BY order_id, payment_sequential ORDER BY arrived_at DESC, file_name DESC) = 1 AS is_last
FROM (
    SELECT file_name, f, f[2] AS number, f[3] AS kind, f[4] AS installments, f[5] AS amount
    FROM (SELECT file_name, unnest(accepted) AS f FROM delivered_records WHERE dataset = 'order_payments')
) JOIN csv_drops USING (file_name)
WHERE order_id IS NOT NULL AND payment_sequential IS NOT NULL
