-- uses: embedding_backlog
SELECT * EXCLUDE (run_no) FROM embedding_backlog WHERE queue_no <= 20000
