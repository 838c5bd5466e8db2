SELECT vector_id, geography, indicator, industry FROM series_catalog ANTI JOIN facts USING (vector_id)
