-- uses: fact_picks, web_totals, sales_picks
-- The report rows for each state of the facts.
SELECT
    COLUMNS(lambda name: NOT regexp_matches(name, '^ga_|^bi_|_rows$')),
    coalesce(COLUMNS('^ga_[^r]'), 0) * fact_rows * coalesce(sales_rows, 1),
    ga_revenue * fact_rows * coalesce(sales_rows, 1) AS ga_revenue,
    bi_conversion,
    bi_revenue
FROM (FROM fact_picks NATURAL LEFT JOIN web_totals NATURAL LEFT JOIN sales_picks)
