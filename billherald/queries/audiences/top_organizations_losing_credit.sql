-- uses: completed_trade_in_promotions, addressable_lines
SELECT market_id, row_number() OVER (PARTITION BY market_id ORDER BY lost_credit DESC, fan)::INT AS rank_nbr,
    fan, account_count, promo_count, lost_credit
FROM (
    SELECT market_id, fan, count(DISTINCT acct_id) AS account_count, count(*) AS promo_count,
        (-coalesce(sum(credit_amount), 0))::DECIMAL(18, 2) AS lost_credit
    FROM completed_trade_in_promotions
    JOIN (SELECT DISTINCT line_id, acct_id, market_id, fan FROM addressable_lines) USING (line_id, acct_id)
    GROUP BY market_id, fan
)
QUALIFY rank_nbr <= 10
