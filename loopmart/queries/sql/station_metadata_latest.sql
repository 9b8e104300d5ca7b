SELECT *, count(*) OVER (PARTITION BY station_id) AS editions
FROM inventory_editions
QUALIFY meta_effective_date = max(meta_effective_date) OVER (PARTITION BY station_id)
