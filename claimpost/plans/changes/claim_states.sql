-- Every state that a claim was ever in. The copied row comes before all changes.
SELECT
    *,
    if(is_deleted, NULL, [claim_number, policy_number, loss_date::VARCHAR, insured_name]) AS details
FROM (
    SELECT *, false AS is_deleted, '-infinity'::TIMESTAMP AS since FROM claims
    UNION ALL BY NAME
    SELECT DISTINCT * EXCLUDE (received_at), changed_at AS since
    FROM claim_changes
    QUALIFY change_id = max(change_id) OVER (PARTITION BY claim_id, changed_at)
)
