SELECT location_id, location_name, count(*) AS total_reviews, avg(rating) AS avg_rating,
    count(*) FILTER (sentiment = 'Positive') AS positive_reviews,
    count(*) FILTER (sentiment = 'Negative') AS negative_reviews,
    count(*) FILTER (sentiment = 'Neutral') AS neutral_reviews,
    (round(positive_reviews * 10000 / total_reviews) / 100)::DECIMAL(38, 2) AS positive_percentage
FROM customer_reviews
JOIN locations USING (location_id)
WHERE review_date >= DATE '2024-10-20'
GROUP BY location_id, location_name
