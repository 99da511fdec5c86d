SELECT * FROM raw_distribution_centers AS centers (dc_id, dc_name, dc_lat, dc_lng)
