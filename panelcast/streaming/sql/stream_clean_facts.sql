-- uses: clean_facts
SELECT DISTINCT * FROM clean_facts
