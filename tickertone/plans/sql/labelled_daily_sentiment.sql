-- Build each topic's daily sentiment from an outside annotator's latest verdicts instead of a model.
WITH verdicts AS (
    SELECT title, if(verdict = 'positive', score, 1 - score) AS sentiment
    FROM title_labels
    WHERE verdict IS NOT NULL AND score IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY title ORDER BY labelled_at DESC, label_id DESC) = 1
), titles AS (
    SELECT topic, title, sentiment, min(seen)::DATE AS news_date
    FROM topic_articles JOIN verdicts USING (title)
    WHERE link IS NOT NULL AND seen IS NOT NULL
    GROUP BY ALL
)
SELECT topic, news_date, count(*) AS n_titles, avg(sentiment) AS sentiment FROM titles GROUP BY ALL
