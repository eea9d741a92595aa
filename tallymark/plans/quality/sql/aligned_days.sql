SELECT * EXCLUDE billing_rows FROM $clean_analytics a FULL JOIN $daily_billing_kpis b USING (date)
