"""Input table schemas and their CSV header mappings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field


@dataclass(frozen=True)
class Table:
    """An input table definition.

    `headers` maps column names to CSV headers, and `essential` lists the required columns. Extra columns
    in a file are ignored unless `keeps_other_columns` is set, in which case they are kept as strings.
    """

    name: str
    schema: str
    headers: Mapping[str, str] = field(default_factory=dict)
    essential: tuple[str, ...] = ()
    keeps_other_columns: bool = False

    @property
    def types(self) -> dict[str, str]:
        """The SQL type of each column, in schema order."""
        return dict(column.split() for column in self.schema.split(","))

    @property
    def essential_headers(self) -> list[str]:
        return [self.headers[column] for column in self.essential]


SEARCH_RESPONSES = Table(
    "search_responses",
    "response_id bigint, topic string, keywords string, lang_code string, strategy string, "
    "range_from timestamp, range_to timestamp, fetched_at timestamp, body string",
)
ARTICLES = Table(
    "articles",
    "file_name string, link string, mobile_link string, title string, seen_at string, image string, "
    "site string, lang string, country string",
    headers={
        "link": "Link",
        "mobile_link": "Mobile Link",
        "title": "Title",
        "seen_at": "Date",
        "image": "Image",
        "site": "Domain",
        "lang": "Language",
        "country": "Country",
    },
    essential=("title", "seen_at", "link"),
)
HEADLINES = Table(
    "headlines",
    "file_name string, title string, published string, link string, outlet string",
    headers={"title": "Title", "published": "Date", "link": "Link", "outlet": "Outlet"},
    essential=("title", "published", "link"),
)
FORUM_POSTS = Table(
    "forum_posts",
    "post_id bigint, file_name string, title string, created_utc bigint, url string, selftext string, "
    "votes bigint, retrieved_at timestamp",
    headers={
        "post_id": "id",
        "title": "title",
        "created_utc": "created_utc",
        "url": "url",
        "selftext": "selftext",
        "votes": "score",
    },
    essential=("title", "created_utc", "url"),
)
MICRO_POSTS = Table(
    "micro_posts",
    "post_id bigint, file_name string, tweet string, posted string, link string, likes bigint",
    headers={
        "post_id": "id",
        "tweet": "tweet",
        "posted": "date",
        "link": "link",
        "likes": "likes",
    },
    essential=("tweet", "posted", "link"),
)
PREPARED_NEWS = Table(
    "prepared_news",
    "file_name string, title string, news_date string, link string",
    headers={"title": "Title", "news_date": "Date", "link": "Link"},
    essential=("title",),
)
FILTER_KEYWORDS = Table(
    "filter_keywords", "file_name string, line_no bigint, keyword string"
)
TITLE_LABELS = Table(
    "title_labels",
    "label_id bigint, title string, verdict string, score double, labelled_at timestamp",
    headers={
        name: name for name in ("label_id", "title", "verdict", "score", "labelled_at")
    },
    essential=("label_id", "title", "verdict", "labelled_at"),
)
WORD_WEIGHTS = Table(
    "word_weights",
    "word string, weight double",
    headers={"word": "word", "weight": "weight"},
    essential=("word", "weight"),
)
PRICE_QUOTES = Table(
    "price_quotes",
    "market string, trade_date string, close_price string, open_price string, high_price string, "
    "low_price string, vol string, quote_unit string, loaded_at timestamp",
    headers={
        "trade_date": "Date",
        "close_price": "Price",
        "open_price": "Open",
        "high_price": "High",
        "low_price": "Low",
        "vol": "Vol.",
        "quote_unit": "Unit",
    },
    essential=("trade_date", "close_price"),
    keeps_other_columns=True,
)
CLEANED_PRICES = Table(
    "cleaned_prices",
    "market string, trade_date date, close_price double, open_price double, high_price double, "
    "low_price double, quote_unit string, loaded_at timestamp",
    headers={
        column: header
        for column, header in PRICE_QUOTES.headers.items()
        if column != "vol"
    },
    essential=PRICE_QUOTES.essential,
    keeps_other_columns=True,
)
DAILY_RETURNS = Table(
    "daily_returns",
    "study string, market string, obs_date date, daily_return double",
    headers={"obs_date": "Date", "daily_return": "Daily Return"},
    essential=("obs_date", "daily_return"),
)
DAILY_SENTIMENT = Table(
    "daily_sentiment",
    "study string, feed string, market string, kind string, obs_date date, sentiment double",
    headers={"obs_date": "Date", "sentiment": "Sentiment"},
    essential=("obs_date", "sentiment"),
)
MARKET_LINKS = Table(
    "market_links",
    "market_a string, market_b string, importance double",
    headers={"market_a": "A", "market_b": "B", "importance": "Importance"},
    essential=("market_a", "market_b"),
)

# Maps each supported news feed to its table. The `essential` columns are title, date and link, in that order.
FEED_TABLES = {
    "gdelt": ARTICLES,
    "googlenews": HEADLINES,
    "reddit": FORUM_POSTS,
    "twitter": MICRO_POSTS,
}
