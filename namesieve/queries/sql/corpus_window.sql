-- uses: news_scan
SELECT * FROM news_scan WHERE d >= DATE '2025-07-02'
