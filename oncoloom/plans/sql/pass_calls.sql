-- The calls that passed their caller's filter.
SELECT * FROM variants v WHERE v.filter = 'PASS'
