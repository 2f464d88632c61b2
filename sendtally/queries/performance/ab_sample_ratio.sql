-- uses: unique_facts
WITH sizes AS (
    SELECT id, greatest(sum(unique_recipients), 0) AS n, avg(n) OVER (PARTITION BY id) AS even
    FROM unique_facts
    WHERE id IS NOT NULL AND variation_name <> ''
    GROUP BY id, variation_name
)
SELECT
    id,
    count(*) AS arms,
    sum(n)::BIGINT AS recipients,
    sum((n - even) * (n - even) / even) AS chi_square,
    (cbrt(chi_square / (arms - 1)) - 1 + 2 / (9 * (arms - 1))) / sqrt(2 / (9 * (arms - 1))) AS z,
    z > 3.09 AS uneven
FROM sizes
GROUP BY id
HAVING arms > 1 AND sum(n) > 0
