-- Capacity rows of the latest extract day (the default run instant is the latest extract).
SELECT * EXCLUDE (extracted_at) FROM capacity_extract
WHERE CAST(timezone('UTC', extracted_at) AS DATE) =
      (SELECT max(CAST(timezone('UTC', extracted_at) AS DATE)) FROM capacity_extract)
