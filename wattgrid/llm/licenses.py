"""Licence detection by diagonal voting.

Every two-word sequence of every text is joined to the places where it stands
in known licence phrases. Matches that belong to one copy of a phrase lie on one
diagonal: text position minus phrase position is the same. Counting matches per
diagonal, and merging neighbouring diagonals where words were added or left out,
finds whole and edited copies without comparing texts with phrases directly.
Licences often differ in one word only, so a notice found this way counts only
if the words that tell licences apart are the same.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattgrid.llm.common import table

# Phrases whose every exact occurrence is counted, with their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual notices and passages of licences, also found when a few words differ, with their labels.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "this work is licensed under the gnu general public license version 3": "gpl-3.0",
    "released under the mit license": "mit-notice",
    "permission is hereby granted free of charge to any person obtaining a copy of this software": "mit-text",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "licensed under cc by nc 4 0": "cc-by-nc-4.0",
    "above copyright notice and this permission notice shall be included in all copies or substantial portions of the software": "mit-text",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted": "isc",
    "licensed under the isc license": "isc",
    "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer": "bsd",
    "software is provided by the copyright holders and contributors as is and any express or implied warranties": "bsd",
    "neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products": "bsd-3-clause",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "under the bsd license": "bsd",
    "apache license 2 0": "apache-2.0",
    "unless required by applicable law or agreed to in writing software distributed under the license is distributed on an as is basis": "apache-2.0",
    "each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license": "apache-2.0",
    "mozilla public license 1 1": "mpl-1.1",
    "mozilla public license 2 0": "mpl-2.0",
    "each contributor hereby grants you a world wide royalty free non exclusive license under intellectual property rights": "mpl",
    "eclipse public license 1 0": "epl-1.0",
    "eclipse public license v1 0": "epl-1.0",
    "eclipse public license 2 0": "epl-2.0",
    "eclipse public license v2 0": "epl-2.0",
    "accompanying program is provided under the terms of this eclipse public license": "epl",
    "boost software license version 1 0": "bsl-1.0",
    "any person or organization obtaining a copy of the software and accompanying documentation covered by this license": "bsl-1.0",
    "this is free and unencumbered software released into the public domain": "unlicense",
    "in no event will the authors be held liable for any damages arising from the use of this software": "zlib",
    "artistic license 2 0": "artistic-2.0",
    "cc0 1 0": "cc0-1.0",
    "license applies to any program or other work which contains a notice placed by the copyright holder "
    "saying it may be distributed under the terms of this general public license": "gpl",
    "gnu general public license is a free copyleft license for software and other kinds of works": "gpl-3.0",
    "applies to any software library or other program which contains a notice placed by the copyright holder or other authorized party "
    "saying it may be distributed under the terms of this lesser general public license": "lgpl-2.1",
    "this version of the gnu lesser general public license incorporates the terms and conditions of version 3 of the gnu general public license": "lgpl-3.0",
    "gnu affero general public license is a free copyleft license for software and other kinds of works": "agpl-3.0",
}
for _id in "mit isc apache-2.0 bsd-2-clause bsd-3-clause mpl-1.1 mpl-2.0 epl-1.0 epl-2.0 gpl-2.0 gpl-3.0 lgpl-2.1 lgpl-3.0 agpl-3.0 bsl-1.0 unlicense zlib".split():
    NOTICES["spdx license identifier " + _id.replace("-", " ").replace(".", " ")] = _id
for _kind, _short, _version in [("", "gpl", "1"), ("", "gpl", "2"), ("", "gpl", "3"), ("library ", "lgpl", "2"), ("lesser ", "lgpl", "2 1"), ("lesser ", "lgpl", "3"), ("affero ", "agpl", "3")]:
    _name, _label = f"gnu {_kind}general public license", f"{_short}-{_version.replace(' ', '.') if ' ' in _version else _version + '.0'}"
    NOTICES |= {text: _label for text in (
        f"{_name} version {_version}", f"{_name} v{_version}", f"version {_version} of the {_name}", f"under the {_short}v{_version}",
        f"{_name} as published by the free software foundation either version {_version}")}
for _terms in ("", "nc", "sa", "nd", "nc sa", "nc nd"):
    _long = " ".join(["attribution", *({"nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}[t] for t in _terms.split())])
    for _version in ("1 0", "2 0", "2 5", "3 0", "4 0"):
        _label = "-".join(["cc", "by", *_terms.split(), _version.replace(" ", ".")])
        NOTICES |= {" ".join(text.split()): _label for text in (
            f"cc by {_terms} {_version}", f"creative commons {_long} {_version}", f"creativecommons org licenses by {_terms} {_version}")}

# Words that tell licences apart: those of a notice must all be found.
TELLING = set("""apache mit isc bsd mozilla eclipse boost artistic gpl lgpl agpl mpl epl bsl cc0 organization general lesser library affero cc creativecommons by nc sa nd
    attribution noncommercial sharealike noderivatives 1 2 3 4 5 v1 v2 v3 gplv1 gplv2 gplv3 lgplv2 lgplv3 agplv3""".split())
# Words that make another licence of a notice with the first word, if they stand within it.
CHANGING = {"general": {"lesser", "library", "affero"}, "cc": {"nc", "sa", "nd"}, "creativecommons": {"nc", "sa", "nd"}, "person": {"organization"},
            "attribution": {"noncommercial", "sharealike", "noderivatives", "noderivs", "non", "share", "no"}}

MAX_SHIFT = 3
MIN_COVER = 0.8


def plain_words(text: Column) -> Column:
    """The words of ``text`` with A-Z in lower case; ASCII signs and white space separate them."""
    # The Kelvin sign is the one character besides A-Z whose lower case is a plain letter.
    text = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(text, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


TEMPLATES = [(text.split(), label) for text, label in (PHRASES | NOTICES).items()]  # the exact ones come first


def template_grams(spark: SparkSession) -> DataFrame:
    """Every two-word sequence of the known phrases with its place; a fixed, small table.

    ``not_before`` and ``not_after`` are words that may not stand next to it.
    """
    rows = []
    for phrase, (words, _) in enumerate(TEMPLATES):
        changing = sorted(set().union(*[CHANGING.get(w, ()) for w in words]) - set(words)) if phrase >= len(PHRASES) else []
        rows += [(phrase, at, words[at], words[at + 1], changing if at else [], changing if at + 2 < len(words) else []) for at in range(len(words) - 1)]
    grams = spark.createDataFrame(rows, "phrase int, at int, first string, second string, not_before array<string>, not_after array<string>")
    return grams.withColumn("gram", F.xxhash64("first", "second"))


def matches(docs: DataFrame, text: str = "text") -> DataFrame:
    """Words that begin a two-word sequence of a known phrase, one row per match and phrase place.

    Each text also gives one row for its first word, or for having none, so that
    texts without a match stay in the result.
    """
    grams = F.broadcast(template_grams(docs.sparkSession))
    row = F.struct(*[docs[c] for c in docs.columns if c != text])
    words = docs.select(F.monotonically_increasing_id().alias("id"), row.alias("row"), plain_words(docs[text]).alias("w"))
    pairs = (words.select("id", "row", F.size("w").cast("long").alias("n_words"), "w", F.posexplode_outer("w").alias("pos", "word"))
             .withColumns({"next": F.get("w", F.col("pos") + 1), "before": F.get("w", F.col("pos") - 1), "after": F.get("w", F.col("pos") + 2)}).drop("w"))
    same = (F.xxhash64("word", "next") == grams["gram"]) & (pairs["word"] == grams["first"]) & (pairs["next"] == grams["second"])
    within = lambda words, word: F.coalesce(F.array_contains(words, F.col(word)), F.lit(False))
    return (pairs.join(grams, same, "left").where(F.col("phrase").isNotNull() | (F.coalesce("pos", F.lit(0)) == 0))
            .select("id", "row", "n_words", "pos", "phrase", "at", (within("not_before", "before") | within("not_after", "after")).alias("changed")))


def licensed(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (its other columns) and the licences named in its text.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` count and place
    exact occurrences of ``PHRASES``; ``labels`` adds the notices of which four
    fifths of the words stand in order, and ``score`` is the largest such share.
    Notices of which a telling word is missing, or another one was added, do not count.
    Null and empty texts have no words and no labels.
    """
    of_phrase = lambda values, kind: F.get(F.lit(values).cast(f"array<{kind}>"), F.col("phrase"))
    size, label = of_phrase([len(words) for words, _ in TEMPLATES], "int"), of_phrase([name for _, name in TEMPLATES], "string")
    telling = of_phrase([[i for i, w in enumerate(words) if w in TELLING] for words, _ in TEMPLATES], "array<int>")
    exact = F.col("phrase") < len(PHRASES)
    covered = F.array_distinct(F.flatten(F.transform(F.collect_set("at"), lambda a: F.array(a, a + 1))))
    diagonals = (matches(docs, text).repartition("id")
                 .groupBy("id", "n_words", "phrase", (F.col("pos") - F.col("at")).alias("diagonal"))
                 .agg(F.first("row").alias("row"), F.max("changed").alias("changed"), covered.alias("covered")))
    # A diagonal goes on from the one before if it lies near and covers later words of the phrase.
    order = Window.partitionBy("id", "phrase").orderBy(F.col("diagonal") + F.array_min("covered"), "diagonal")
    before, ended = F.lag("diagonal").over(order), F.lag(F.array_max("covered")).over(order)
    apart = F.coalesce((F.abs(F.col("diagonal") - before) > MAX_SHIFT) | (F.array_min("covered") <= ended), F.lit(True))
    whole = exact & (F.size("covered") == size)
    spans = (diagonals.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order))
             .groupBy("id", "n_words", "phrase", "span")
             .agg(F.first("row").alias("row"), F.max("changed").alias("changed"), F.count_if(whole).alias("n"),
                  F.min(F.when(whole, F.col("diagonal"))).cast("long").alias("first"), F.max(F.when(whole, F.col("diagonal"))).cast("long").alias("last"),
                  F.array_distinct(F.flatten(F.collect_list("covered"))).alias("found")))
    agrees = ~F.col("changed") & (F.size(F.array_except(telling, "found")) == 0)
    share = F.when(exact, (F.col("n") > 0).cast("double")).when(agrees, F.size("found") / size)
    names = lambda c: F.array_join(F.sort_array(F.collect_set(c)), ",")
    return (spans.withColumns({"share": share, "label": label}).groupBy("id", "n_words")
            .agg(F.first("row").alias("row"), F.sum("n").alias("n_base"), F.min("first").alias("first_word"), F.max("last").alias("last_word"),
                 names(F.when(F.col("n") > 0, F.col("label"))).alias("base_labels"),
                 names(F.when(F.col("share") >= MIN_COVER, F.col("label"))).alias("labels"),
                 F.coalesce(F.max("share"), F.lit(0.0)).alias("score"))
            .drop("id"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return licensed(docs).select("row.doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
