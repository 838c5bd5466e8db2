-- What incremental loads land, whatever their batch ids.
SELECT fetch_id, vector_id, ref_period, value, release_time FROM delivered WHERE depth <= 36
