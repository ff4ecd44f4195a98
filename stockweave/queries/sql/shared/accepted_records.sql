-- All records, valid or not, of the accepted deliveries.
SELECT r.*
FROM checked_records r
JOIN delivery_verdicts USING (feed, delivery_id)
WHERE verdict = 'accepted'
