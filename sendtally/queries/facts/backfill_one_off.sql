-- uses: possible_facts
SELECT * EXCLUDE (listed_edit, is_one_off)
FROM possible_facts
WHERE listed_edit IS NULL AND is_one_off
