WITH RECURSIVE people AS (
    SELECT {external: external, id: customer_id} AS account,
        if(contains(customer_email, '@'), lower(trim(customer_email, ' ')), NULL) AS email,
        nullif(lower(trim(customer_name, ' ')), '') AS name,
        nullif(customer_birthday, DATE '1900-01-01') AS birthday
    FROM (
        SELECT false AS external, * FROM d_customer
        UNION ALL BY NAME SELECT true AS external, * FROM ext_customers
    )
    WHERE customer_id IS NOT NULL
), links AS (
    SELECT a.account AS here, b.account AS there FROM people a JOIN people b USING (email)
    UNION SELECT a.account, b.account FROM people a JOIN people b USING (name, birthday)
), reached (account, here) AS (
    SELECT account, account FROM people
    UNION SELECT account, there FROM reached JOIN links USING (here)
)
SELECT if(account.external, 'external', 'warehouse') AS origin, account.id AS customer_id,
    if(head.external, 'external', 'warehouse') AS cluster_origin, head.id AS cluster_customer_id,
    cluster_size
FROM (SELECT account, min(here) AS head, count(*) AS cluster_size FROM reached GROUP BY account)
