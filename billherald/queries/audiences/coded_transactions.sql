-- Promotion transactions with their codes as they are compared, and their place in the version order.
SELECT *,
    upper(trim(promo_id, ' ')) AS promo_key,
    upper(trim(status_cd, ' ')) AS status,
    coalesce(upper(trim(deleted_ind, ' ')) = 'Y', false) AS deleted,
    coalesce(
        applied_count = total_count AND total_count > 0 AND credit_start_seq = 1 AND status = 'F', false
    ) AS completed,
    load_ts::DATE AS load_date,
    row_number() OVER (
        PARTITION BY line_id, promo_key, promo_seq
        ORDER BY update_ts DESC NULLS FIRST, load_ts DESC NULLS FIRST, trans_ts DESC NULLS FIRST,
            acct_id DESC NULLS FIRST, phone_number DESC NULLS FIRST, promo_id DESC NULLS FIRST,
            status_cd DESC NULLS FIRST, status_reason_cd DESC NULLS FIRST, status_date DESC NULLS FIRST,
            effective_date DESC NULLS FIRST, credit_start_date DESC NULLS FIRST, credit_start_seq DESC NULLS FIRST,
            next_credit_date DESC NULLS FIRST, end_date DESC NULLS FIRST, credit_amount DESC NULLS FIRST,
            trans_type_cd DESC NULLS FIRST, trans_sub_type_cd DESC NULLS FIRST, applied_count DESC NULLS FIRST,
            total_count DESC NULLS FIRST, deleted_ind DESC NULLS FIRST
    ) AS version_nbr
FROM promo_transactions
