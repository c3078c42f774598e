SELECT *
FROM payments
QUALIFY 1 = row_number() OVER (
    PARTITION BY msno
    ORDER BY transaction_date DESC NULLS LAST, payment_plan_days DESC NULLS LAST, actual_amount_paid DESC NULLS LAST,
             payment_method_id DESC NULLS LAST, plan_list_price DESC NULLS LAST, is_auto_renew DESC NULLS LAST,
             membership_expire_date DESC NULLS LAST, is_cancel DESC NULLS LAST
)
