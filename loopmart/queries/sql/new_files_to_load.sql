SELECT f.*,
       CASE WHEN count(h.loaded_at) = 0 THEN 'NEW'
            WHEN bool_or(h.size_bytes = f.size_bytes AND h.modified_at = f.modified_at) THEN 'EXPIRED'
            ELSE 'CHANGED' END AS reason,
       max(h.loaded_at) AS last_loaded_at
FROM stage_files f
ANTI JOIN (SELECT * FROM load_history WHERE loaded_at >= TIMESTAMP '2024-02-01')
     USING (file_name, size_bytes, modified_at)
LEFT JOIN load_history h ON h.file_name = f.file_name
GROUP BY ALL
