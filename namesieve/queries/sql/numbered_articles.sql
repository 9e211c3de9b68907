SELECT row_number() OVER (ORDER BY news_articles) AS row_no, * FROM news_articles
