-- uses: pending_credit_audience
SELECT ban, credit_details FROM pending_credit_audience
