-- Spreads the smallest account of each person id along the links until nothing new is reached.
WITH RECURSIVE filings AS (
    SELECT DISTINCT customer_id, customer_unique_id AS person FROM raw_customers WHERE customer_id IS NOT NULL
), links AS (
    SELECT DISTINCT a.person, b.person AS other FROM filings a JOIN filings b USING (customer_id) WHERE a.person <> b.person
), reached(person, account) AS (
    SELECT person, min(customer_id) FROM filings WHERE person IS NOT NULL GROUP BY person
    UNION
    SELECT other, account FROM reached JOIN links USING (person)
), members AS (
    SELECT customer_id, coalesce(min(account), customer_id) AS group_id
    FROM filings LEFT JOIN reached USING (person) GROUP BY customer_id
), sizes AS (
    SELECT group_id, count(DISTINCT customer_id) AS accounts, count(DISTINCT person) AS person_ids
    FROM members JOIN filings USING (customer_id) GROUP BY group_id
)
SELECT * FROM members JOIN sizes USING (group_id)
