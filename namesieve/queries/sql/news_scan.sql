SELECT gkgrecordid, doc_id, d, dt, source_name, tone, persons, orgs, locations, themes, text_stub,
       avg_tone, url
FROM news_articles
