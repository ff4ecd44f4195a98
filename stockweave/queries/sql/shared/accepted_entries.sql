-- The staged entries of the accepted deliveries.
SELECT e.*
FROM staged_entries e
JOIN delivery_verdicts USING (delivery_id)
WHERE feed = 'stock' AND verdict = 'accepted'
