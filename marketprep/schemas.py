"""Declared schemas of the landed inputs and of the stored tables."""

from pyspark.sql import types as T

RAW_QUOTES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("Date", T.StringType()),
    T.StructField("Open", T.DoubleType()),
    T.StructField("High", T.DoubleType()),
    T.StructField("Low", T.DoubleType()),
    T.StructField("Close", T.DoubleType()),
    T.StructField("Volume", T.LongType()),
])

SYMBOLS = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("label", T.StringType()),
    T.StructField("kind", T.StringType()),
])

RAW_TICKER_NEWS = T.StructType([
    T.StructField("headline", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("publisher", T.StringType()),
    T.StructField("date", T.StringType()),
    T.StructField("stock", T.StringType()),
])

PAYLOADS = T.StructType([
    T.StructField("payload_seq", T.LongType()),
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

REGISTRY = T.StructType([
    T.StructField("source_rank", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("kind", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("categories", T.ArrayType(T.StringType())),
])

COMPANIES = T.StructType([
    T.StructField("ticker", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
])

LANDED = {
    "raw_quotes": RAW_QUOTES,
    "symbols": SYMBOLS,
    "raw_ticker_news": RAW_TICKER_NEWS,
    "payloads": PAYLOADS,
    "registry": REGISTRY,
    "companies": COMPANIES,
}

# Stored base tables. ``date`` is never null in the two bar tables.
STOCK_PRICES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()),
    T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()),
    T.StructField("volume", T.LongType()),
    T.StructField("company", T.StringType()),
    T.StructField("ticker", T.StringType()),
])

MARKET_INDICATORS = T.StructType([
    *STOCK_PRICES.fields[:7],
    T.StructField("indicator", T.StringType()),
    T.StructField("ticker", T.StringType()),
])

NEWS_ARTICLES = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("headline", T.StringType()),
    T.StructField("summary", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("source_categories", T.StringType()),
    T.StructField("tags", T.StringType()),
])

HF_NEWS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("headline", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("ticker", T.StringType()),
    T.StructField("url", T.StringType()),
])

COMPANY_TABLE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("ticker", T.StringType(), False),
    T.StructField("name", T.StringType()),
    T.StructField("sector", T.StringType()),
])
