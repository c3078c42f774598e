WITH paid AS (
    SELECT *
    FROM all_payments
    QUALIFY 1 = row_number() OVER (
        PARTITION BY msno
        ORDER BY transaction_date DESC NULLS LAST, payment_plan_days DESC NULLS LAST, actual_amount_paid DESC NULLS LAST
    )
), affected AS (
    SELECT msno FROM csv_scan_indexed UNION SELECT msno FROM csv_scan UNION SELECT msno FROM late_logs
)
SELECT msno, least(greatest(coalesce(bd, 25), 18), 70) AS bd,
       coalesce(DATE '2017-03-31' - day, 0) AS days_since_last_trans, payment_plan_days, actual_amount_paid,
       coalesce(lcount, 0) AS lcount, num_unq, total_secs, msno IN (SELECT msno FROM affected) AS refreshed
FROM scoring_cohort
LEFT JOIN members_upsert USING (msno)
LEFT JOIN paid USING (msno)
LEFT JOIN log_summary_merge USING (msno)
LEFT JOIN calendar ON packed = transaction_date
