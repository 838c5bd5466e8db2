"""Data model keys and the publisher's labels and codes.

A *series* (``vector_id``) has one geography, indicator and industry. A *point* is a (series, period)
pair, and each batch that ingests the point adds a *version* of it. A *fact* is the current version of a
first-of-month point whose series is in the catalog. A *cell* is a combination of month and the three labels.
"""

POINT_KEY = ("vector_id", "ref_period")
FACT_KEY = ("vector_id", "date_key")
RESPONSE_KEY = ("fetch_id", "response_id")
LABEL_COLUMNS = ("geography", "indicator", "industry")

# A change in any of these columns counts as a revision. A new release time alone does not.
TRACKED_COLUMNS = ("value", "status_code", "symbol_code")

# Default baseline geography for regional comparisons; jobs can override it.
NATION = "Orravia"

# Labels exactly as they appear in the source data.
ALL_INDUSTRIES = "Total, all industries"
LABOUR_FORCE = "Labour force"
EMPLOYMENT = "Employment"
UNEMPLOYMENT = "Unemployment"
UNEMPLOYMENT_RATE = "Unemployment rate"
PARTICIPATION_RATE = "Participation rate"
EMPLOYMENT_RATE = "Employment rate"
RATE_INDICATORS = (UNEMPLOYMENT_RATE, PARTICIPATION_RATE, EMPLOYMENT_RATE)
RATE_UNIT = "Percent"
COUNT_UNIT = "Persons (thousands)"

# The publisher's codes for provisional and suppressed values.
PROVISIONAL_SYMBOL = 1
SUPPRESSED_STATUS = 7

# Status of a successful response from the publisher's API.
SUCCESS = "SUCCESS"

# Batch statuses and load modes recorded in the ledger.
RUNNING = "running"
SUCCEEDED = "succeeded"
FAILED = "failed"
INCREMENTAL, FULL = "incremental", "full"

# Periods ingested per series: three years cover routine revisions, and 1000 periods cover any full history.
INCREMENTAL_PERIODS = 36
FULL_PERIODS = 1000
