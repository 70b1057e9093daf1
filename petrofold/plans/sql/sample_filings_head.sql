-- First 2000 data lines of each file, repeats once.
SELECT DISTINCT * FROM well_filings WHERE line_no BETWEEN 2 AND 2001
