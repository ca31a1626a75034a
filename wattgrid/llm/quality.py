"""Quality filtering by weak supervision.

Simple rules about a text's shape each vote "good" or "bad", or abstain.
Expectation-maximisation over the vote patterns of the whole corpus estimates
how often each rule is right, without labels, and the weighted votes give every
document a probability of being good. Everything runs as Spark expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattgrid.llm.common import blank_words, let, staged, table

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOLS = "#*$%&|<>"
EM_ROUNDS = 40
KEEP_PROBABILITY = 0.5


def with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words in three-word windows found at least twice in the text.

    Each window becomes one long: its hash in the high bits, its position in as
    many low bits as the text needs. Sorting brings equal windows together, so
    the work stays n log n for texts of any length. Every step is a column of
    its own, which is computed once however often the next one looks at it.
    """
    words, place, keys, starts = F.col("words"), F.col("place"), F.col("keys"), F.col("starts")
    one, three, rest = F.lit(1).cast("long"), F.lit(3).cast("long"), F.greatest(F.size("words") - 2, F.lit(0))
    bits = F.coalesce(F.ceil(F.log2(F.size(words) + F.lit(1.0))).cast("int"), F.lit(0))
    windows = F.arrays_zip(F.slice(words, 1, rest).alias("a"), F.slice(words, 2, rest).alias("b"), F.slice(words, 3, rest).alias("c"))
    key = lambda window, i: F.xxhash64(window).bitwiseAND(F.col("window")).bitwiseOR(i)
    pairs = F.arrays_zip(F.slice(keys, 1, F.greatest(F.size(keys) - 1, F.lit(0))).alias("a"),
                         F.slice(keys, 2, F.greatest(F.size(keys) - 1, F.lit(0))).alias("b"))
    equal = F.filter(pairs, lambda p: p["a"].bitwiseXOR(p["b"]).bitwiseAND(F.col("window")) == 0)
    return (df.withColumn("place", F.call_function("shiftleft", one, bits) - 1)
            .withColumn("window", F.bitwise_not("place"))
            .withColumn("keys", F.sort_array(F.transform(windows, key))).drop("words")
            .withColumn("starts", F.sort_array(F.array_distinct(F.flatten(F.transform(
                equal, lambda p: F.array(p["a"].bitwiseAND(place), p["b"].bitwiseAND(place))))))).drop("keys", "place", "window")
            .withColumn("n_repeat_words", F.aggregate(
                F.transform(starts, lambda x, k: F.least(three, F.coalesce(F.get(starts, k + 1) - x, three))),
                F.lit(0).cast("long"), lambda a, b: a + b)).drop("starts"))


def with_measures(df: DataFrame) -> DataFrame:
    """Replace ``text`` by the counts that the rules look at; a null text counts as empty."""
    text, marks, words, lines = F.coalesce("text", F.lit("")), F.col("marks"), F.col("words"), F.col("lines")
    only = lambda keep: F.length(F.regexp_replace(marks, f"[^{keep}]+", "")).cast("long")
    counted = (df.select("row", blank_words(text).alias("words"),
                         F.regexp_replace(text, f"[^{SYMBOLS}A-Z!?]+", "").alias("marks"),
                         F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
               .select("row", "words",
                       F.size(words).cast("long").alias("n_words"),
                       F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
                       F.size(lines).cast("long").alias("n_lines"),
                       (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
                       only(SYMBOLS).alias("n_symbols"), only("A-Z").alias("n_capitals"), only("!?").alias("n_shouts")))
    return with_repeated_words(counted)


def vote(good: Column, bad: Column) -> Column:
    """1 for good, -1 for bad, 0 to abstain."""
    return F.when(bad, -1).when(good, 1).otherwise(0)


def votes() -> Column:
    """The rules' votes over the columns of ``measured``."""
    n, chars = F.col("n_words"), F.greatest(F.col("word_chars"), F.lit(1))
    mean_length = chars / F.greatest(n, F.lit(1))
    return F.array(
        vote(n >= 2 * MIN_WORDS, n < MIN_WORDS),
        vote(mean_length.between(3, 9), ~mean_length.between(2, 14)),
        vote(F.col("n_symbols") * 100 <= n, F.col("n_symbols") * 5 > n),
        vote(F.col("n_dup_lines") == 0, F.col("n_dup_lines") * 10 > F.col("n_lines") * 3),
        vote(F.col("n_repeat_words") * 20 <= n, F.col("n_repeat_words") * 4 > n),
        vote(F.col("n_capitals") * 10 <= chars, F.col("n_capitals") * 10 > chars * 3),
        vote(F.col("n_shouts") * 50 <= n, F.col("n_shouts") * 5 > n),
    )


def measured(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Per row of ``docs``: ``row`` (its columns, the text only if asked for), the measures and the votes."""
    row = F.struct(*[docs[c] for c in docs.columns if c != text or keep_text])
    return with_measures(docs.select(row.alias("row"), docs[text].alias("text"))).withColumn("votes", votes())


def rule_weights(voted: DataFrame, rounds: int = EM_ROUNDS) -> DataFrame:
    """One row with ``weights``: prior log odds of a good document, and what votes add to them.

    The model has, for each rule, how often it votes good for good and for bad
    documents. ``weights`` holds the prior, then each rule's log likelihood
    ratio of a good vote, then each rule's of a bad vote. Documents are first
    counted per vote pattern, so the fold below sees at most 3^rules patterns
    whatever the size of the corpus.
    """
    patterns = voted.groupBy("votes").agg(F.count("*").cast("double").alias("n"))
    one = patterns.agg(F.sort_array(F.collect_list(F.struct("votes", "n"))).alias("p"))
    total = lambda xs, of: F.aggregate(xs, F.lit(0.0), lambda a, x: a + of(x))
    rules = F.sequence(F.lit(0), F.size(F.col("p")[0]["votes"]) - 1)

    def improve(weights: Column, _: Column) -> Column:
        believed = F.transform("p", lambda p: F.struct(p["votes"].alias("votes"), (p["n"] * probability(p["votes"], weights)).alias("good"), p["n"].alias("n")))

        def update(believed: Column) -> Column:
            good, bad = lambda p: p["good"], lambda p: p["n"] - p["good"]
            # One vote of either kind is added to each class, so no rate is ever 0 or 1.
            rate = lambda j, vote, of: ((total(F.filter(believed, lambda p: p["votes"][j] == vote), of) + 1)
                                        / (total(F.filter(believed, lambda p: p["votes"][j] != 0), of) + 2))
            # A rule is taken to be no worse than chance: its good votes never speak against a document, nor bad ones for it.
            limit = {1: F.greatest, -1: F.least}
            ratio = lambda vote: F.transform(rules, lambda j: limit[vote](F.lit(0.0), F.log(rate(j, vote, good) / rate(j, vote, bad))))
            prior = F.log((total(believed, good) + 1) / (total(believed, bad) + 1))
            return F.concat(F.array(prior), ratio(1), ratio(-1))

        return let(believed, update)

    # To begin with, a good vote counts a little for a document and a bad vote much against it.
    start = F.concat(F.array(F.lit(0.0)), F.transform(rules, lambda _: F.lit(0.5)), F.transform(rules, lambda _: F.lit(-5.0)))
    return one.where(F.size("p") > 0).select(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), start, improve).alias("weights"))


def probability(votes: Column, weights: Column) -> Column:
    """Probability of a good document, from its votes and the weights."""
    added = F.transform(votes, lambda v, j: F.when(v > 0, weights[j + 1]).when(v < 0, weights[j + 1 + F.size(votes)]).otherwise(0.0))
    return 1 / (1 + F.exp(-F.aggregate(added, weights[0], lambda a, b: a + b)))


def judged(docs: DataFrame, text: str = "text", keep_text: bool = False) -> DataFrame:
    """One row per row of ``docs``: ``row`` (as of ``measured``), measures, ``quality``, ``kept``.

    A text of under 50 words, or with over half of its words in repeated
    three-word windows, fails outright; the others are kept when their
    probability of being good is at least one half. The rules' rates are estimated
    on the texts that do not fail outright. An empty table gives an
    empty result; repeated rows are judged alike.
    """
    rows = staged(measured(docs, text, keep_text), "quality")
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    weights = rule_weights(rows.where(~failed)).first()
    values = F.array(*[F.lit(float(w)) for w in (weights["weights"] if weights else [0.0] * 15)])
    return (rows.withColumn("base_failed", failed)
            .withColumn("quality", probability(F.col("votes"), values))
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= KEEP_PROBABILITY)))


def kept_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is kept."""
    return judged(docs, text, keep_text=True).where("kept").select("row.*")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return judged(docs).select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                               "base_failed", "kept", "quality")
