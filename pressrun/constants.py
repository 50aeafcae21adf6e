"""Values the warehouse rules are defined by.

These are the business constants of the daily news job: defaults a user may
override through function parameters.
"""

# Label given to articles whose author is missing or blank.
DEFAULT_AUTHOR = "Autor Desconhecido"

# URL schemes an article link must start with (case-sensitive, untrimmed).
VALID_URL_PREFIXES = ("http://", "https://")

# Raw-zone file naming: prefix + yyMMdd stamp of the batch date + suffix.
RAW_FILE_PREFIX = "noticias_brutas_"
RAW_FILE_SUFFIX = ".json"
BATCH_STAMP_FORMAT = "yyMMdd"

# Subscription the feed is requested with: keyword and countries.
DEFAULT_KEYWORD = "Inteligência Artificial"
DEFAULT_COUNTRIES = ("br",)

# Fields a record must carry (non-null, non-blank) to be kept.
REQUIRED_FIELDS = ("title", "description")

# Business key of an article.
BUSINESS_KEY = ("title", "source")

# Alert when the invalid-URL share of loaded articles is strictly above this.
INVALID_URL_ALERT_PCT = 10.0

# Volume query: sources with strictly more stored articles than this.
TOP_SOURCES_MORE_THAN = 5

# Newest-articles report size and preview size.
NEWEST_ARTICLES_K = 100
PREVIEW_ROWS = 5

# Status of a daily run.
STATUS_SUCCESS = "success"
STATUS_ABORTED = "aborted"

# Row outcomes of a delivered article.
OUTCOME_REJECTED = "rejected"
OUTCOME_DUPLICATE = "duplicate"
OUTCOME_LOADED = "loaded"
