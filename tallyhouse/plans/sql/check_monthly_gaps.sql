SELECT vector_id, month_start AS missing_month FROM spanned_months
EXCEPT
SELECT vector_id, month_start FROM facts
