SELECT * FROM district_summary ORDER BY year DESC, month DESC, district_sk LIMIT 20
