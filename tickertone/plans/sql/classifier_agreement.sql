-- Check a classifier against the annotator's verdicts before its scores are averaged into daily series.
SELECT least(floor(sentiment * 10), 9)::INTEGER AS band, count(*) AS n_verdicts, avg(sentiment) AS sentiment,
       avg((verdict = 'positive')::INTEGER) AS positive_share,
       avg(((verdict = 'positive') = (z >= 0))::INTEGER) AS agreement
FROM title_labels JOIN title_sentiment USING (title)
WHERE verdict IN ('positive', 'negative')
GROUP BY band
