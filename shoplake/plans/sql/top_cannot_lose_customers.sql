-- The 50 highest-spending customers of the 'Cannot Lose Them' segment.
SELECT customer_id, recency_days, frequency, monetary FROM dim_customers_rfm
WHERE rfm_segment = 'Cannot Lose Them' ORDER BY monetary DESC, customer_id ASC LIMIT 50
