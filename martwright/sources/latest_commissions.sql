-- The current version of every affiliate commission.
SELECT *
FROM affiliate_commissions
QUALIFY row_number() OVER (PARTITION BY commission_id ORDER BY version_at DESC, row_id DESC) = 1
