-- uses: expiry_candidates
SELECT * EXCLUDE (detail_total) FROM expiry_candidates
