-- uses: bill_pairs
SELECT *, (increase - explained)::DECIMAL(18, 2) AS unexplained FROM bill_pairs WHERE increase >= 20
