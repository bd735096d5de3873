-- Staged sales ids on more than one row.
SELECT src_txn_id, count(*) AS duplicate_count
FROM stg_sales
GROUP BY src_txn_id
HAVING count(*) > 1
ORDER BY duplicate_count DESC
