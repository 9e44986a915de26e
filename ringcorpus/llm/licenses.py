"""Licence notices in texts, found with DataFrame functions only.

Words are runs of ASCII letters and digits and of characters beyond ASCII, A to Z in lower case. Each
notice below has a key phrase that must stand word for word, and is indexed under the two rarest words of
that phrase in the corpus at hand (highest inverse document frequency), so none is missed whatever other
words differ. Where a text holds both at their distance in the phrase, the notice is laid over the text there
and the share of its words that stand in place is taken. Short names must match in full, longer notices in four
fifths of their words; as words may be dropped or inserted, theirs may stand up to SHIFT words off.

Null and empty texts have no words and no labels, and score 0. Repeated rows get equal results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of licences: label and words.
NAMES = (
    ("gpl", "gnu general public license"),
    ("apache", "apache license"),
    ("cc-by", "cc by"),
    ("mit", "mit license"),
)
#: Longer notices and further names: label, opening words, and the key phrase within them.
NOTICES = (
    ("agpl", "gnu affero general public license", "gnu affero general public license"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("bsd", "bsd license", "bsd license"),
    ("isc", "isc license", "isc license"),
    ("bsl", "boost software license", "boost software license"),
    ("epl", "eclipse public license", "eclipse public license"),
    ("cddl", "common development and distribution license", "common development and distribution license"),
    ("eupl", "european union public licence", "european union public licence"),
    ("gfdl", "gnu free documentation license", "gnu free documentation license"),
    ("cc0", "cc0 1 0", "cc0"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("cc-by-nd", "cc by nd", "cc by nd"),
    ("cc-by", "creative commons attribution", "creative commons attribution"),
    ("apache", "licensed under the apache license version 2 0 the license you may not use this file except in compliance with the license", "apache license"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "free software"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "free of charge"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "source and binary forms"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "with or without fee"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "public domain"),
    # Disclaimers, which also stand without the opening.
    ("apache", "software distributed under the license is distributed on an as is basis without warranties or conditions of any kind", "on an as is basis"),
    ("mit", "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement", "purpose and noninfringement"),
    ("bsd", "any express or implied warranties including but not limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed", "purpose are disclaimed"),
    ("isc", "the software is provided as is and the author disclaims all warranties with regard to this software", "disclaims all warranties"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable for any damages", "will the authors be held liable"),
)
#: Licences named by lines such as "SPDX-License-Identifier: GPL-3.0-only": the first word of the identifier, or more where it takes more to tell.
TAGGED = ("agpl", "apache", "bsd", "bsl", "cc0", "cc by", "cc by nc", "cc by nd", "cc by sa", "cddl", "epl", "eupl", "gfdl", "gpl", "isc", "lgpl", "mit", "mpl", "unlicense", "zlib")
TAG = "spdx license identifier "
SHARE = 0.8
#: As many words as the longest notice can lack.
SHIFT = 4
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def notices() -> list[tuple[str, str, str, bool]]:
    """Label, words and key phrase of everything to look for, and whether it is a plain name."""
    tags = [(name.replace(" ", "-"), TAG + name, TAG + name, False) for name in TAGGED]
    return [(*n, n[1], True) for n in NAMES] + [(*n, False) for n in NOTICES] + tags


def text_words(text: Column) -> Column:
    parts = F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.array_remove(parts, "")


def word_counts(words: DataFrame) -> dict[str, int]:
    """In how many texts each word of the key phrases stands; at most a few hundred rows."""
    known = sorted({w for _, _, key, _ in notices() for w in key.split()})
    held = words.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
    return {r[0]: r[1] for r in held.groupBy("word").count().collect()}


def index(counts: dict[str, int]) -> tuple[Column, list[str]]:
    """The notices as a literal array, each under the two rarest words of its key phrase (one word twice, if it has no
    other), and the rarest words of all."""
    entries, rare = [], set()
    for name, phrase, key, base in notices():
        words, key_words = phrase.split(), key.split()
        start = next(i for i in range(len(words)) if words[i:][: len(key_words)] == key_words)
        at, other = (2 * sorted(range(start, start + len(key_words)), key=lambda i: (counts.get(words[i], 0), i))[:2])[:2]
        share, shift = (1.0, 0) if len(words) < 8 else (SHARE, SHIFT)
        values = {"label": name, "rare": words[at], "at": at, "other": words[other], "gap": other - at, "key_at": start, "share": share, "shift": shift, "base": base}
        lists = {"phrase": words, "key": key_words}
        entries.append(F.struct(*(F.lit(v).alias(k) for k, v in values.items()), *(F.array(*map(F.lit, v)).alias(k) for k, v in lists.items())))
        rare.add(words[at])
    return F.array(*entries), sorted(rare)


def license_places(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words`` and ``places``: an array of (start, label, base, share), by start.
    ``base`` marks the plain names of licences."""
    words = docs.select(text_words(F.col(text)).alias("words"))
    known, rare = index(word_counts(words))
    found = docs.withColumn("_words", text_words(F.col(text)))
    hits = F.filter(F.transform("_words", lambda w, i: F.when(w.isin(*rare), F.struct(w.alias("word"), i.alias("at")))), lambda h: h.isNotNull())
    found = found.withColumn("_hits", F.when(F.arrays_overlap("_words", F.array(*map(F.lit, rare))), hits).otherwise(F.expr("array()")))

    def laid(hit: Column) -> Column:
        """The notices under a hit's word, laid over the text."""
        here = F.filter(known, lambda n: (n["rare"] == hit["word"]) & (F.get("_words", hit["at"] + n["gap"]) == n["other"]) & (n["at"] <= hit["at"] + n["shift"]) & (n["at"] - n["key_at"] <= hit["at"]))

        def compared(n: Column) -> Column:
            start = hit["at"] - n["at"]

            def in_place(word: Column, i: Column) -> Column:
                first, end = (F.greatest(F.lit(0), start + i + d) for d in (-n["shift"], n["shift"] + 1))
                return F.array_contains(F.slice("_words", first + 1, end - first), word).cast("int")

            share = F.aggregate(F.transform(n["phrase"], in_place), F.lit(0), lambda x, y: x + y) / F.size(n["phrase"])
            key = F.slice("_words", start + n["key_at"] + 1, F.size(n["key"])) == n["key"]
            return F.when(key & (share >= n["share"]), F.struct(F.greatest(F.lit(0), start).cast("long").alias("start"), n["label"].alias("label"), n["base"].alias("base"), share.alias("share")))

        return F.filter(F.transform(here, compared), lambda p: p.isNotNull())

    places = F.array_sort(F.flatten(F.transform("_hits", laid)))
    return found.withColumn("n_words", F.size("_words").cast("long")).withColumn("places", places).drop("_words", "_hits")
