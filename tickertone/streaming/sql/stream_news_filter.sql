-- Clean and keyword-filter short posts as they arrive, and append each new one to `prepared`.
SELECT topic, title, news_date, link FROM news_prepare WHERE feed = 'twitter'
