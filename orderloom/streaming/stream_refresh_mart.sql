FROM (${customer_monthly_report})
