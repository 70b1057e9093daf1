-- The five latest points of the annual oil series.
SELECT ds, y FROM (SELECT * FROM oil_yearly_series ORDER BY ds DESC LIMIT 5) ORDER BY ds
