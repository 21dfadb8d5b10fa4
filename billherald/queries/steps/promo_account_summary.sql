-- uses: expiry_candidates
SELECT * EXCLUDE (promo_details) FROM expiry_candidates
