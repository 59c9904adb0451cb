-- Daily target after merging all batches: latest landing per sample, NaN kept.
SELECT * FROM obs_daily
QUALIFY row_number() OVER (PARTITION BY timestamp, latitude, longitude ORDER BY landed_at DESC, obs_id DESC) = 1
