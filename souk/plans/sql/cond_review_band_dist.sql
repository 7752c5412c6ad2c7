SELECT review_band, count(*) AS review_count FROM cond_review GROUP BY review_band
