-- Every size of which the revision quantiles are estimated.
SELECT indicator, abs(value - old_value) AS size FROM versions WHERE size > 0
