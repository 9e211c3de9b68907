-- uses: corpus_window
SELECT * FROM corpus_window WHERE d BETWEEN DATE '2025-09-01' AND DATE '2025-09-30'
