-- uses: unique_facts
WITH arms AS (
    SELECT
        id, variation_name,
        coalesce(sum(unique_recipients), 0)::BIGINT AS n,
        coalesce(sum(conversions), 0)::BIGINT AS c
    FROM unique_facts
    WHERE id IS NOT NULL AND variation_name <> ''
    GROUP BY ALL
    HAVING n > 0 AND c BETWEEN 0 AND n
), base AS (
    SELECT * FROM arms QUALIFY variation_name = min(variation_name) OVER (PARTITION BY id)
), pairs AS (
    SELECT
        id, arms.variation_name, base.variation_name AS baseline,
        arms.n AS recipients, arms.c AS conversions,
        arms.c / arms.n AS rate, base.c / base.n AS baseline_rate,
        (arms.c + base.c) / (arms.n + base.n) AS p,
        (rate - baseline_rate) / nullif(sqrt(p * (1 - p) * (1 / arms.n + 1 / base.n)), 0) AS z
    FROM arms JOIN base USING (id)
    WHERE arms.variation_name <> base.variation_name
)
SELECT * EXCLUDE (p), coalesce(abs(z) > 1.96, false) AS significant FROM pairs
