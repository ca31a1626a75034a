"""Secret detection with two character Markov models.

Known formats (assignments, access keys, long hexadecimal strings) are found by
pattern. Other long strings are scored: one model has the character transitions
of random strings, learnt from the secrets that the patterns label, and one those
of ordinary words. A string that the first explains much better is a secret too.
Everything that touches texts is a Spark expression.
"""

from __future__ import annotations

import string
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.common import let, running_totals, table

ASSIGNED = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
# A run shorter than these lengths is no secret; longer matches are the same with and without the bound.
# Looking back first saves trying every later start within a run.
ACCESS = r"AKIA[A-Z0-9]{16,}"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}"
CANDIDATE = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"
KINDS = ["assign", "access", "hex", "random"]
MIN_ASSIGNED = 6

ALPHABET = string.ascii_letters + string.digits + "+/_-"
ORDINARY_TEXTS = 2000  # texts that the ordinary model is fitted on
SMOOTHING = 20.0  # transitions at which a character's own count as much as those of all characters
MIN_LOG_RATIO = 12.0
MASK = "[secret]"

SPAN = "struct<start:int,end:int,kind:int,value:string>"


def spans(text: Column, pattern: str, kind: int, value_group: int = 0, signs: tuple[str, ...] = ()) -> Column:
    """All non-overlapping matches of ``pattern``, leftmost first, with their places.

    Every match holds one of ``signs``: texts without any are not searched, as
    looking for a fixed string is much cheaper than for a pattern.

    Splitting at the same pattern gives what lies between the matches, and so
    where each one starts.
    """
    found = F.arrays_zip(F.split(text, pattern).alias("gap"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("all"),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(value_group)).alias("value"))
    matched = F.filter(found, lambda m: m["all"].isNotNull())

    def placed(ms: Column) -> Column:
        ends = running_totals(F.transform(ms, lambda m: F.length(m["gap"]) + F.length(m["all"])))
        return let(ends, lambda e: F.transform(ms, lambda m, i: F.struct(
            (F.get(e, i) - F.length(m["all"])).alias("start"), F.get(e, i).alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value"))))

    possible = reduce(lambda a, b: a | b, [text.contains(x) for x in signs], F.lit(not signs))
    return F.when(possible & text.rlike(pattern), let(matched, placed)).otherwise(F.array().cast(f"array<{SPAN}>"))


def known_secrets(text: Column) -> Column:
    """Secrets of known formats, by start and then kind."""
    assigned = F.filter(spans(text, ASSIGNED, 0, 2, ("=", ":")), lambda s: F.length(s["value"]) >= MIN_ASSIGNED)
    return F.sort_array(F.concat(assigned, spans(text, ACCESS, 1, signs=("AKIA",)), spans(text, HEXADECIMAL, 2)))


def transitions(strings: DataFrame) -> DataFrame:
    """How often each character follows each other one in column ``value``: a row per pair at most."""
    letters = strings.select(F.split("value", "").alias("c"))
    pairs = letters.select(F.explode(F.arrays_zip(F.slice("c", 1, F.greatest(F.size("c") - 1, F.lit(0))).alias("a"),
                                                  F.slice("c", 2, F.size("c")).alias("b"))).alias("p"))
    return pairs.where(F.col("p.b").isNotNull()).groupBy("p.a", "p.b").count()


def log_probabilities(counts: DataFrame) -> np.ndarray:
    """Log probability of each character after each other one, over ``ALPHABET``.

    After characters that were seldom seen, it tends to how common a character is
    anywhere; each is taken to have been seen once more than it was.
    """
    seen = np.zeros((len(ALPHABET), len(ALPHABET)))
    for a, b, n in counts.collect():
        if a in ALPHABET and b in ALPHABET:
            seen[ALPHABET.index(a), ALPHABET.index(b)] += n
    anywhere = (seen.sum(axis=0) + 1) / (seen.sum() + len(ALPHABET))
    return np.log((seen + SMOOTHING * anywhere) / (seen.sum(axis=1, keepdims=True) + SMOOTHING))


def fitted(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Log ratio of each transition: random strings against ordinary words.

    Random strings are the known secrets of all texts. Ordinary words come from
    ``ORDINARY_TEXTS`` different texts drawn by hash, less those with known secrets, and
    stand in at least two different ones.
    """
    texts = docs.select(F.coalesce(docs[text], F.lit("")).alias("text"))
    random = texts.select(F.explode(known_secrets(F.col("text"))["value"]).alias("value")).distinct()
    # Only hashes are sorted: whole texts would all meet in one task.
    drawn = texts.select(F.xxhash64("text").alias("h")).distinct().orderBy("h").limit(ORDINARY_TEXTS).agg(F.max("h")).first()[0]
    plain = texts.where(F.xxhash64("text") <= F.lit(drawn).cast("long")).where(F.size(known_secrets(F.col("text"))) == 0)
    words = F.explode(F.regexp_extract_all("text", F.lit(r"[A-Za-z0-9+/_-]{4,}"), F.lit(0)))
    # A string of one text only may itself be random.
    ordinary = plain.select(F.xxhash64("text").alias("of"), words.alias("value")).groupBy("value").agg(F.count_distinct("of").alias("n")).where("n > 1")
    return log_probabilities(transitions(random)) - log_probabilities(transitions(ordinary))


def log_ratio(value: Column, model: np.ndarray) -> Column:
    """How much better the random model explains ``value`` than the ordinary one."""
    size = len(ALPHABET)
    places = F.transform(F.split(value, ""), lambda c: F.instr(F.lit(ALPHABET), c) - 1)
    weights = F.lit(model.reshape(-1))
    return let(places, lambda p: F.aggregate(
        F.transform(p, lambda x, i: F.when((i > 0) & (x >= 0) & (F.get(p, i - 1) >= 0), F.get(weights, F.get(p, i - 1) * size + x)).otherwise(0.0)),
        F.lit(0.0), lambda a, b: a + b))


def up_to(places: Column, limits: Column) -> Column:
    """For each of the ascending ``limits``, how many of ``places`` are not above it.

    Both are sorted together, places as even and limits as odd numbers, so the work
    does not grow with the product of their sizes.
    """
    merged = F.sort_array(F.concat(F.transform(places, lambda p: p.cast("long") * 2), F.transform(limits, lambda x: x.cast("long") * 2 + 1)))
    at = F.filter(F.transform(merged, lambda x, i: F.when(x % 2 == 1, i)), lambda i: i.isNotNull())
    return F.transform(at, lambda i, earlier: i - earlier)


def apart(spans: Column, known: Column) -> Column:
    """Those of the ascending, disjoint ``spans`` that overlap none of ``known``.

    A span overlaps none if as many known ones begin before its end as end by its start.
    """
    begun = up_to(F.transform(known, lambda k: k["start"]), F.transform(spans, lambda s: s["end"] - 1))
    ended = up_to(F.transform(known, lambda k: k["end"]), F.transform(spans, lambda s: s["start"]))
    return let(begun, lambda b: let(ended, lambda e: F.filter(spans, lambda s, i: F.get(b, i) == F.get(e, i))))


def secrets(text: Column, model: np.ndarray) -> Column:
    """All secrets of ``text``: the known formats, and random-looking strings outside them."""
    likely = F.filter(spans(text, CANDIDATE, 3), lambda c: log_ratio(c["value"], model) >= MIN_LOG_RATIO)
    return let(known_secrets(text), lambda known: let(likely, lambda found: F.when(
        F.size(found) > 0, F.sort_array(F.concat(known, apart(found, known)))).otherwise(known)))


def masked(text: Column, found: Column) -> Column:
    """``text`` with every secret replaced by ``MASK``; overlapping ones share a mask."""
    state = "struct<at:int,out:array<string>>"

    def step(s: Column, x: Column) -> Column:
        new = F.concat(s["out"], F.array(F.substring(text, s["at"] + 1, x["start"] - s["at"]), F.lit(MASK)))
        return F.struct(F.greatest(s["at"], x["end"]).alias("at"), F.when(x["start"] >= s["at"], new).otherwise(s["out"]).alias("out"))

    begin = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("out")).cast(state)
    done = lambda s: F.concat(F.array_join(s["out"], ""), F.substring(text, s["at"] + 1, F.length(text)))
    return F.when(F.size(found) > 0, F.aggregate(found, begin, step, done)).otherwise(text)


def with_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``row`` (all its columns) and ``secrets``, an array of spans.

    A span has start, end (after its last character), kind (a place in ``KINDS``)
    and value. Null and empty texts have no secrets; repeated rows have the same.
    """
    model = fitted(docs, text)
    row = F.struct(*[docs[c] for c in docs.columns])
    return docs.select(row.alias("row"), secrets(F.coalesce(docs[text], F.lit("")), model).alias("secrets"))


def without_secrets(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every secret in the text masked; other texts stay as they are."""
    found = with_secrets(docs, text)
    return found.select(*[(masked(F.col("row")[c], F.col("secrets")) if c == text else F.col("row")[c]).alias(c) for c in docs.columns])


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts and places by kind."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    kinds = F.array(*map(F.lit, KINDS))
    listed = lambda found: F.array_join(F.transform(found, lambda s: F.concat_ws(":", kinds[s["kind"]], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return with_secrets(docs).select("row.doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                                     F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
