"""Market-mood scoring of loaded articles.

The warehouse exists so a downstream team can follow the market's mood.  This
operator gives every loaded article a lexicon score: the title and description
are lower-cased and split into words, words found in a positive or a negative
market lexicon are counted, and

    score = (positive - negative) / (positive + negative)   (0 when neither)

labels the article 'positive' (> 0), 'negative' (< 0) or 'neutral'.  Counting
uses Spark's higher-order array functions, so the scoring runs in the JVM
next to the scan with no Python per row and no shuffle; the lexicons are
small constant sets inlined into the plan as hash-set lookups.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pressrun.functions import published_instant
from pressrun.operators.quality import keep_clean

# Portuguese market-news words read as good news.
POSITIVE_WORDS = (
    "alta", "altas", "avanço", "avanços", "avança", "crescimento", "cresce", "crescem",
    "ganho", "ganhos", "lucro", "lucros", "recorde", "recordes", "otimismo", "otimista",
    "expansão", "valorização", "valoriza", "recuperação", "sobe", "sobem", "subida",
    "aprovação", "investimento", "investimentos", "inovação", "sucesso", "positivo", "forte",
)

# Portuguese market-news words read as bad news.
NEGATIVE_WORDS = (
    "queda", "quedas", "cai", "caem", "crise", "crises", "prejuízo", "prejuízos", "perda",
    "perdas", "risco", "riscos", "recessão", "inflação", "demissão", "demissões", "baixa",
    "desvalorização", "pessimismo", "pessimista", "falência", "calote", "dívida", "dívidas",
    "incerteza", "tensão", "fraude", "negativo", "fraco", "colapso",
)

# Word separators: anything that is not a letter, a digit or an apostrophe.
WORD_SPLIT = r"[^\p{L}\p{N}']+"


def _hits(words: Column, lexicon: Sequence[str]) -> Column:
    # ``isin`` over a literal list is optimised into a hash-set lookup (InSet).
    return F.size(F.filter(words, lambda w: w.isin(*lexicon)))


def score_articles(df: DataFrame, text_cols: Sequence[str] = ("title", "description"),
                   positive: Sequence[str] = POSITIVE_WORDS,
                   negative: Sequence[str] = NEGATIVE_WORDS) -> DataFrame:
    """Add ``words``, ``positive_hits``, ``negative_hits``, ``score`` and ``mood``."""
    text = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in text_cols]))
    words = F.filter(F.split(text, WORD_SPLIT), lambda w: w != F.lit(""))
    scored = (df.withColumn("_words", words)
                .withColumn("words", F.size("_words"))
                .withColumn("positive_hits", _hits(F.col("_words"), positive))
                .withColumn("negative_hits", _hits(F.col("_words"), negative))
                .drop("_words"))
    hits = F.col("positive_hits") + F.col("negative_hits")
    score = F.coalesce(F.try_divide((F.col("positive_hits") - F.col("negative_hits")).cast("double"), hits),
                       F.lit(0.0))
    return (scored.withColumn("score", score)
                  .withColumn("mood", F.when(F.col("score") > 0, F.lit("positive"))
                                       .when(F.col("score") < 0, F.lit("negative"))
                                       .otherwise(F.lit("neutral"))))


def dated_texts(feed: DataFrame, runs: DataFrame) -> DataFrame:
    """One text per article with its publication instant and the topics it was fetched for.

    An article is one (title, source) over all dates, taken from its first clean
    row.  ``topics`` are the distinct keywords of the fetch runs behind any of its
    clean rows, sorted.  Topics are gathered next to the lowest position of each
    key, so the full texts are joined on that unique position and never grouped.
    """
    clean = keep_clean(feed)
    topics = (clean.select("ingest_seq", "title", "source", "run_id")
              .join(runs.select("run_id", "keywords"), "run_id", "left")
              .groupBy("title", "source")
              .agg(F.min("ingest_seq").alias("ingest_seq"), F.sort_array(F.collect_set("keywords")).alias("topics"))
              .select("ingest_seq", "topics"))
    return (clean.join(topics, "ingest_seq")
            .select(F.col("ingest_seq").alias("article_id"), "batch_date", "title", "description", "source",
                    "language", published_instant("published_at").alias("published_ts"), "topics"))


def mood_by_topic(feed: DataFrame, runs: DataFrame, days: int = 7) -> DataFrame:
    """Per batch date and subscribed topic: articles, how many are positive and negative, and their mean score.

    An article counts once per date and topic, however often it was delivered.
    ``trend`` is the mean score over all articles of the last ``days`` days.  Rows
    whose run is unknown have a null topic.
    """
    day = ("batch_date", "topic")
    scored = score_articles(keep_clean(feed)).select("ingest_seq", "run_id", "batch_date", "title", "source", "score")
    articles = (scored.join(runs.select("run_id", F.col("keywords").alias("topic")), "run_id", "left")
                .groupBy(*day, "title", "source").agg(F.min_by("score", "ingest_seq").alias("score")))
    moods = articles.groupBy(*day).agg(F.count(F.lit(1)).alias("articles"), F.count_if(F.col("score") > 0).alias("positive"),
                                       F.count_if(F.col("score") < 0).alias("negative"), F.sum("score").alias("total"))
    recent = Window.partitionBy("topic").orderBy(F.unix_date("batch_date")).rangeBetween(1 - days, 0)
    return moods.select(*day, "articles", "positive", "negative", (F.col("total") / F.col("articles")).alias("mean_score"),
                        (F.sum("total").over(recent) / F.sum("articles").over(recent)).alias("trend"))
