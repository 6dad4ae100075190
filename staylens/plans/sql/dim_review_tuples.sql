SELECT DISTINCT
    number_of_reviews, review_scores_accuracy, review_scores_cleanliness, review_scores_checkin,
    review_scores_communication, review_scores_value
FROM stage
