-- uses: flat_facts, normalize_analytics
SELECT *, 'kept' AS origin FROM flat_facts ANTI JOIN normalize_analytics USING (date, id)
UNION ALL
SELECT *, 'replaced' FROM normalize_analytics SEMI JOIN flat_facts USING (date, id)
UNION ALL
SELECT *, 'inserted' FROM normalize_analytics ANTI JOIN flat_facts USING (date, id)
