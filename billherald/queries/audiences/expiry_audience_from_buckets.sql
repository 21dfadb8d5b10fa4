-- uses: promotion_expiry_audience
FROM promotion_expiry_audience
