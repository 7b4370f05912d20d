"""Registry of the jobs exposed by the CLI."""

from tickertone.plans import (
    archive,
    correlation,
    end_to_end,
    estimates,
    forecast,
    harvest,
    ingestion,
    network,
    news,
    prices,
    sentiment,
)
from tickertone.streaming import markets as market_streams
from tickertone.streaming import news as news_streams

JOBS = (
    ingestion.ingest_articles,
    ingestion.response_parse_status,
    ingestion.ingest_resume_plan,
    ingestion.ingest_coverage_gaps,
    ingestion.ingest_backfill_plan,
    ingestion.merge_article_batches,
    harvest.harvest_adaptive,
    harvest.harvest_daily,
    harvest.adaptive_intervals,
    harvest.daily_interval_counts,
    harvest.article_search,
    harvest.searches_to_exports,
    news.news_prepare,
    news.news_file_catalog,
    news.news_distinct_titles,
    news.news_null_profile,
    news.keyword_filter_profile,
    news.keyword_hit_counts,
    news.news_csv_round_trip,
    news.forum_posts_upsert,
    prices.prices_prepare,
    prices.prices_upsert,
    prices.returns_from_prices,
    prices.price_quality_report,
    prices.article_price_reaction,
    sentiment.news_sentiment_by_title,
    sentiment.news_sentiment_by_day,
    sentiment.sentiment_pretrained_model,
    sentiment.sentiment_incremental_refresh,
    sentiment.labelled_daily_sentiment,
    sentiment.classifier_agreement,
    sentiment.sentiment_classifier_holdout,
    sentiment.learned_sentiment_by_day,
    archive.title_label_coverage,
    archive.sentiment_rollup,
    archive.site_sentiment_bias,
    archive.syndicated_titles,
    archive.news_volume_spikes,
    archive.topic_shared_article_links,
    estimates.approx_distinct_titles,
    estimates.approx_sentiment_quantiles,
    estimates.approx_frequent_sites,
    estimates.approx_topic_sentiment,
    estimates.approx_correlated_markets,
    correlation.correlate_sentiment,
    correlation.correlation_link_counts,
    correlation.smooth_sentiment_series,
    correlation.series_quality_report,
    correlation.correlate_returns,
    correlation.combined_market_network,
    correlation.correlation_spanning_forest,
    correlation.feed_agreement,
    correlation.sentiment_return_lead_lag,
    correlation.rolling_sentiment_return_correlation,
    correlation.sentiment_return_regression,
    end_to_end.news_to_correlations,
    end_to_end.news_to_forecasts,
    forecast.returns_lagged_frame,
    forecast.returns_moving_averages,
    forecast.sentiment_features,
    forecast.feature_matrix,
    forecast.feature_null_profile,
    forecast.market_day_panel,
    forecast.baseline_forecast_metrics,
    forecast.forecast_returns,
    forecast.forecast_returns_with_sentiment,
    forecast.forecast_ablation,
    forecast.forecast_from_stored_models,
    forecast.forecast_walk_forward,
    forecast.forecast_importance_links,
    forecast.forecast_explanations,
    network.link_counts,
    network.network_export,
    network.network_nodes,
    network.link_influence_rank,
    network.link_components,
    network.link_reach,
    network.link_communities,
    news_streams.stream_ingest_articles,
    news_streams.stream_news_filter,
    news_streams.stream_daily_sentiment,
    news_streams.stream_interval_counts,
    news_streams.stream_story_waves,
    news_streams.stream_shared_articles,
    market_streams.stream_latest_prices,
    market_streams.stream_return_averages,
)
