SELECT file_name, min(delivered_on) AS delivered_on
FROM raw_file_deliveries
WHERE delivered_on IS NOT NULL
GROUP BY file_name
