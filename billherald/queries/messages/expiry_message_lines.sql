-- uses: shown_details
SELECT message_seq, sequence, 'Trade-In' AS promo_type, 'Trade-In' AS promo_name, amount AS promo_amount, line_last4
FROM shown_details
WHERE campaign_id = 'PROMOTION_EXPIRY'
