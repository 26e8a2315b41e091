WITH {first_lines}, {curated}
SELECT * FROM curated
