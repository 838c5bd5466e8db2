SELECT check_name, count(*) AS violations FROM violations GROUP BY check_name
