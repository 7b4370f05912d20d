-- Every day of the default calendar.
SELECT DATE '2019-03-01' + day::INTEGER AS obs_date FROM range(1462) AS days(day)
