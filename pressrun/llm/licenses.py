"""Label documents with the licences they state.

Licence wording is known beforehand: short names such as "mit license" and the
opening sentences of common licence texts.  Corpus-wide document frequencies
show which of their words are rare.  Each document is searched only for the
rarest words of each template; a hit says where the template would begin, and
the words around it decide.  The key phrase must stand there word for word, and
enough of the remaining words must stand at their places.  Everything here is
DataFrame code that runs inside the JVM.
"""

from __future__ import annotations

import math
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressrun.llm.arrays import let, total

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


class Template(NamedTuple):
    """Licence wording: its label, its text, and the phrase within it that must be present."""

    label: str
    text: str
    key: str


# Names by which documents refer to licences.
NAMES = [Template(label, name, name) for label, name in [
    ("gpl", "gnu general public license"), ("apache", "apache license"), ("cc-by", "cc by"), ("mit", "mit license")]]

# Opening sentences of licence texts and notices.
NOTICES = [
    Template("apache", "licensed under the apache license version 2 0 the license you may not use this file except "
                       "in compliance with the license", "you may not use this file except in compliance"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted "
                    "provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Template("cc-by", "this work is licensed under a creative commons attribution 4 0 international license",
             "creative commons attribution"),
    Template("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu "
                    "general public license as published by the free software foundation",
             "redistribute it and or modify it under the terms of the gnu"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee "
                    "is hereby granted", "for any purpose with or without fee is hereby granted"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                    "associated documentation files", "permission is hereby granted free of charge"),
    Template("mpl", "this source code form is subject to the terms of the mozilla public license v 2 0",
             "subject to the terms of the mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
]
# Words looked up per template, and the least share of its words that must stand in place.
RARE_WORDS, MIN_SHARE = 3, 0.7


def words(text: Column) -> Column:
    """The lower-cased words of a text, in order; none for a null text.

    Splitting between words is faster than extracting them; the blanks put
    around the text make its first and last part empty, and these are cut off.
    """
    parts = F.split(F.lower(F.concat(F.lit(" "), F.coalesce(text, F.lit("")), F.lit(" "))), BETWEEN)
    return let(parts, lambda p: F.slice(p, F.lit(2), F.size(p) - 2))


def _strings(values: list[str]) -> Column:
    return F.array(*[F.lit(v) for v in values])


def rarity(docs: DataFrame, vocabulary: list[str], text_col: str = "text") -> dict[str, float]:
    """Inverse document frequency of each given word over all documents.

    The driver receives one row per word of the vocabulary.
    """
    seen = docs.select(F.explode(F.array_intersect(words(F.col(text_col)), _strings(vocabulary))).alias("word"))
    counts = {r["word"]: r["n"] for r in seen.groupBy("word").agg(F.count(F.lit(1)).alias("n")).collect()}
    return {w: -math.log1p(counts.get(w, 0)) for w in vocabulary}


def _matches(text_words: Column, templates: list[Template], rare: dict[str, float]) -> Column:
    """Verified places: start, template number, and the share of the template's words in place."""
    split = [re.findall(WORD, t.text) for t in templates]
    postings: dict[str, list[tuple[int, int]]] = {}
    for number, template in enumerate(split):
        for word in sorted(set(template), key=lambda w: (-rare[w], w))[:RARE_WORDS]:
            postings.setdefault(word, []).extend((number, k) for k, w in enumerate(template) if w == word)
    lookup = F.create_map(*[x for word, places in postings.items() for x in (
        F.lit(word), F.array(*[F.struct(F.lit(n).alias("template"), F.lit(k).alias("at")) for n, k in places]))])
    known = F.array(*[F.struct(
        _strings(template).alias("words"), _strings(re.findall(WORD, t.key)).alias("key"),
        F.lit(_place(template, re.findall(WORD, t.key))).alias("key_at")) for t, template in zip(templates, split)])

    def starts(w: Column) -> Column:
        # A place and a template number in one integer, so that repeats are found by hashing.
        hits = F.filter(F.sequence(F.lit(0), F.size(w) - 1), lambda i: F.array_contains(_strings([*postings]), F.get(w, i)))
        return F.array_distinct(F.flatten(F.transform(hits, lambda i: F.transform(
            F.element_at(lookup, F.get(w, i)),
            lambda p: (i - p["at"]).cast("long") * len(templates) + p["template"]))))

    def checked(w: Column, code: Column) -> Column:
        number = F.pmod(code, F.lit(len(templates))).cast("int")
        start = F.floor((code - number) / len(templates)).cast("int")
        return let(F.struct(start.alias("start"), number.alias("template"), F.get(known, number).alias("t")),
                   lambda x: F.struct(x["start"], x["template"], F.when(
                       _stands(w, x["t"]["key"], x["start"] + x["t"]["key_at"]),
                       total(F.transform(x["t"]["words"], lambda word, k: F.coalesce(
                           (F.get(w, x["start"] + k) == word).cast("int"), F.lit(0)))) / F.size(x["t"]["words"])
                   ).otherwise(0.0).alias("share")))

    found = let(text_words, lambda w: F.filter(F.transform(starts(w), lambda code: checked(w, code)),
                                               lambda x: x["share"] >= MIN_SHARE))
    return F.when(F.arrays_overlap(text_words, _strings([*postings])), found)


def _place(whole: list[str], part: list[str]) -> int:
    return next(k for k in range(len(whole)) if whole[k:k + len(part)] == part)


def _stands(w: Column, phrase: Column, at: Column) -> Column:
    return F.forall(F.transform(phrase, lambda word, k: F.coalesce(F.get(w, at + k) == word, F.lit(False))), lambda x: x)


def label_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   names: list[Template] = NAMES, notices: list[Template] = NOTICES) -> DataFrame:
    """The licences that each document names or quotes.

    Returns the id, ``n_words``, ``places`` (start word and label of each licence
    name, in order), ``labels`` (sorted, of names and notices) and ``score``: the
    largest share of a template's words found in place, 0 without any licence.

    A null text has no words and no licence.  Repeated rows are judged alike;
    other columns are ignored.
    """
    templates = [*names, *notices]
    rare = rarity(docs, sorted({w for t in templates for w in re.findall(WORD, t.text)}), text_col)
    label_of = _strings([t.label for t in templates])
    split = docs.select(F.col(id_col).alias("id"), words(F.col(text_col)).alias("words"))
    empty = F.array().cast("array<struct<start:int,template:int,share:double>>")
    found = split.select("id", let(F.col("words"), lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.coalesce(_matches(w, templates, rare), empty).alias("found"))).alias("x")).select("id", "x.*")
    named = F.filter("found", lambda x: x["template"] < len(names))
    return found.select(
        F.col("id").alias(id_col), "n_words",
        F.array_sort(F.transform(named, lambda x: F.struct(x["start"].alias("start"), F.get(label_of, x["template"]).alias("label")))).alias("places"),
        F.array_sort(F.array_distinct(F.transform("found", lambda x: F.get(label_of, x["template"])))).alias("labels"),
        F.coalesce(F.array_max(F.transform("found", lambda x: x["share"])), F.lit(0.0)).alias("score"))
