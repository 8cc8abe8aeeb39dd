-- Cutting a text at its quotes leaves the unquoted stretches at odd places. Separators are marked only there,
-- with control characters, and an empty stretch between two quoted ones stands for a doubled quote.
WITH cut AS (
    SELECT file_name, dataset, string_split(regexp_replace(file_text, '^\x{FEFF}', ''), '"') AS stretches FROM csv_drops
), marked AS (
    SELECT file_name, dataset, array_to_string(list_transform(stretches, lambda text, place: CASE
        WHEN place % 2 = 0 THEN chr(3) || text
        WHEN text = '' AND place > 1 AND place < len(stretches) THEN '"'
        ELSE regexp_replace(replace(text, ',', chr(1)), '\r?\n', chr(2), 'g') END), '') AS text
    FROM cut
), parsed AS (
    SELECT file_name, dataset,
           [[nullif(replace(field, chr(3), ''), '') FOR field IN string_split(record, chr(1))]
            FOR record IN string_split(text, chr(2)) IF record <> ''] AS records
    FROM marked
), headers(dataset, header) AS (
    VALUES ('customers', ['customer_id', 'customer_unique_id', 'customer_zip_code_prefix', 'customer_city', 'customer_state']),
           ('order_payments', ['order_id', 'payment_sequential', 'payment_type', 'payment_installments', 'payment_value']),
           ('order_reviews', ['review_id', 'order_id', 'review_score', 'review_comment_title', 'review_comment_message',
                              'review_creation_date', 'review_answer_timestamp'])
)
SELECT file_name, dataset, coalesce(records[1] = header, false) AS header_ok, len(records[1]) AS width, records[2:] AS body,
       [record FOR record IN body IF header_ok AND len(record) = width] AS accepted
FROM parsed LEFT JOIN headers USING (dataset)
