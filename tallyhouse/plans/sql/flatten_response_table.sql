SELECT * EXCLUDE (complete) FROM points WHERE complete
