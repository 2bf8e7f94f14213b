SELECT * FROM current_scores
