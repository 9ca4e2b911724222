-- Every day of the calendar.
SELECT DATE '2015-01-01' + range::INTEGER AS date FROM range(1461)
