-- The PASS calls that are expected to change a protein.
SELECT * FROM pass_calls WHERE impact IN ('HIGH', 'MODERATE')
