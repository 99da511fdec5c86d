SELECT v[1]::BIGINT AS id, v[2] AS name, v[3]::DOUBLE AS latitude, v[4]::DOUBLE AS longitude
FROM checked_records
WHERE dataset = 'distribution_centers' AND verdict = 'accepted'
