-- uses: promotion_expiry_audience
SELECT DISTINCT ban, promo_details FROM promotion_expiry_audience
