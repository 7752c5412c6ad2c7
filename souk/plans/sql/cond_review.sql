SELECT * FROM cond_review
