"""Market-mood scoring against a plain Python scorer."""

import re

from pressrun.operators.sentiment import NEGATIVE_WORDS, POSITIVE_WORDS, score_articles


def plain_score(title, description):
    text = " ".join(v or "" for v in (title, description)).lower()
    words = [w for w in re.split(r"[^\w']+", text) if w and not w.startswith("_")]
    pos = sum(w in POSITIVE_WORDS for w in words)
    neg = sum(w in NEGATIVE_WORDS for w in words)
    score = (pos - neg) / (pos + neg) if pos + neg else 0.0
    return len(words), pos, neg, score


def test_scores_match_plain_python(spark):
    # headlines made up for the test
    rows = [("Bolsa em alta, lucro recorde", "Queda do dólar e otimismo"),
            ("Crise e prejuízo", None),
            (None, None),
            ("Inteligência Artificial", "Mercado Financeiro sem novidades"),
            ("ALTA da inflação; QUEDA", "risco, risco e perda")]
    df = spark.createDataFrame(rows, "title string, description string")
    got = score_articles(df).collect()
    for r in got:
        words, pos, neg, score = plain_score(r.title, r.description)
        assert (r.words, r.positive_hits, r.negative_hits) == (words, pos, neg)
        assert abs(r.score - score) < 1e-12
        assert r.mood == ("positive" if score > 0 else "negative" if score < 0 else "neutral")
