SELECT * EXCLUDE (cliqnro) FROM declaration WHERE bpronro = (SELECT max(bpronro) FROM request)
