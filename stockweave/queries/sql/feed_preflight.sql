SELECT *,
       CASE WHEN verdict IN ('misfit', 'duplicate_key') THEN 'failed'
            WHEN rejected > 0 THEN 'completed_with_errors'
            ELSE 'success'
       END AS status
FROM delivery_verdicts
