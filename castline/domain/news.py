"""News popularity dataset: the features are article metrics, and the target is the share count."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, log1p

from castline.functions.numeric import all_finite

# Name of the popularity model in scoring requests.
MODEL_NAME = "online_news_rf_regression"

# The LDA topic weights are the only features whose request payload names differ from their column names.
PAYLOAD_NAMES = {f"lda_{topic:02d}": f"LDA_{topic:02d}" for topic in range(5)}

# The columns of a news CSV file, in order: the url, 59 features and the target.
CSV_COLUMNS = tuple("""
    url timedelta n_tokens_title n_tokens_content n_unique_tokens n_non_stop_words n_non_stop_unique_tokens
    num_hrefs num_self_hrefs num_imgs num_videos average_token_length num_keywords
    data_channel_is_lifestyle data_channel_is_entertainment data_channel_is_bus data_channel_is_socmed
    data_channel_is_tech data_channel_is_world
    kw_min_min kw_max_min kw_avg_min kw_min_max kw_max_max kw_avg_max kw_min_avg kw_max_avg kw_avg_avg
    self_reference_min_shares self_reference_max_shares self_reference_avg_sharess
    weekday_is_monday weekday_is_tuesday weekday_is_wednesday weekday_is_thursday weekday_is_friday
    weekday_is_saturday weekday_is_sunday is_weekend
    LDA_00 LDA_01 LDA_02 LDA_03 LDA_04
    global_subjectivity global_sentiment_polarity global_rate_positive_words global_rate_negative_words
    rate_positive_words rate_negative_words avg_positive_polarity min_positive_polarity max_positive_polarity
    avg_negative_polarity min_negative_polarity max_negative_polarity
    title_subjectivity title_sentiment_polarity abs_title_subjectivity abs_title_sentiment_polarity
    shares
    """.split())

_NON_FEATURE_COLUMNS = ("article_id", "url", "shares", "log_shares")


def feature_names(columns: Iterable[str]) -> list[str]:
    """Return the column names in order, excluding identifier and target columns."""
    return [name for name in columns if name not in _NON_FEATURE_COLUMNS]


def has_valid_target() -> Column:
    """Check that `shares` is greater than -1, so that its log1p is defined."""
    return col("shares") > -1


def log_shares() -> Column:
    """Return the training target, ln(1 + shares). Raw share counts are too heavy-tailed to model directly."""
    return log1p("shares").alias("log_shares")


def prepare_training_data(articles_df: DataFrame) -> DataFrame:
    """Keep the articles with finite features and a valid target, and add `log_shares`."""
    return articles_df.filter(
        all_finite(feature_names(articles_df.columns)) & has_valid_target()
    ).select("*", log_shares())
