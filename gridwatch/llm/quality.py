"""Quality rules whose cutoffs come with a proven limit on false rejections.

Each rule rejects a document if a rate, such as symbols per word, exceeds a
cutoff. Which cutoffs are safe is decided on labelled documents: for every
stratum and every set of cutoffs, one for each rule, an exact binomial test
asks whether all rules together reject good documents more rarely than
allowed. Of the sets that pass, the strictest is used. The significance is
divided among all tests, so that the chosen sets hold together with the wanted
confidence. The few sets with one cutoff for all rules get half of it, which
proves them with few labels; the many others let a rule that good documents
often break be loose, or off, while the rest stay strict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridwatch.llm.storage import stored

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"

#: Rule -> the measure that it divides by the number of words.
RULES = {"symbols": "n_symbols", "repeated_lines": "n_dup_lines", "repeated_words": "n_repeat_words",
         "exclamations": "n_exclamations"}
CUTOFFS = (0.02, 0.05, 0.1, 0.2, 0.3, 0.5)


def _occurrences(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeat_words(words: Column) -> Column:
    """Words inside 3-word windows that occur more than once in ``words``.

    Sorting the windows' hashes, each with its position, puts equal windows
    side by side. Each repeated window covers three words, less what the
    previous repeated one covers already.
    """
    starts = F.when(F.size(words) >= 3, F.sequence(F.lit(0), F.size(words) - 3)).otherwise(F.array().cast("array<int>"))
    windows = F.sort_array(F.transform(starts, lambda i: F.struct(
        F.xxhash64(words[i], words[i + 1], words[i + 2]).alias("hash"), i.alias("start"))))

    def repeated(found: Column) -> Column:
        equal = lambda w, k: w["hash"] == found[k]["hash"]
        twice = F.filter(found, lambda w, k: ((k > 0) & equal(w, k - 1)) | ((k < F.size(found) - 1) & equal(w, k + 1)))
        first = F.struct(F.lit(0).alias("words"), F.lit(-3).alias("last"))
        return F.aggregate(F.sort_array(F.transform(twice, lambda w: w["start"])), first,
                           lambda seen, start: F.struct((seen["words"] + F.least(F.lit(3), start - seen["last"]))
                                                        .alias("words"), start.alias("last")),
                           lambda seen: seen["words"])

    # A one-element transform computes its argument once for all uses inside.
    return F.transform(F.array(windows), repeated)[0]


def measure(text: Column) -> Column:
    """Counts over a whole text as a struct; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    counts = F.transform(F.array(words), lambda w: F.struct(F.size(w).alias("words"), _repeat_words(w).alias("repeats")))
    repeats = F.transform(F.array(lines), lambda found: F.size(found) - F.size(F.array_distinct(found)))
    return F.struct(counts[0].alias("counts"), F.length(F.translate(text, SPACES, "")).alias("word_chars"),
                    _occurrences(text, SYMBOLS).alias("n_symbols"), repeats[0].alias("n_dup_lines"),
                    _occurrences(text, "!").alias("n_exclamations"))


def binomial_tail(successes: Column, trials: Column, rate: float) -> Column:
    """Exact chance of at most ``successes`` in ``trials`` at ``rate``; 1 where they exceed the mean.

    The terms are summed from their logarithms, each derived from the one before.
    """
    odds = F.log(F.lit(rate / (1 - rate)))
    first = F.struct((trials * F.log(F.lit(1 - rate))).alias("log"), F.lit(0.0).alias("sum"))

    def add(seen: Column, k: Column) -> Column:
        following = seen["log"] + F.log((trials - k) / (k + 1)) + odds
        return F.struct(following.alias("log"), (seen["sum"] + F.exp(seen["log"])).alias("sum"))

    terms = F.sequence(F.lit(0).cast("bigint"), successes)
    return F.when(successes >= trials * rate, 1.0).otherwise(F.aggregate(terms, first, add, lambda seen: seen["sum"]))


def most_rejected(trials: Column, rate: float, significance: Column) -> Column:
    """The highest count whose ``binomial_tail`` is within ``significance``; -1 if there is none."""
    bounds = lambda low, high: F.struct(low.cast("bigint").alias("low"), high.cast("bigint").alias("high"))

    def halve(seen: Column, _step: Column) -> Column:
        middle = F.floor((seen["low"] + seen["high"]) / 2)
        return F.when(seen["high"] - seen["low"] <= 1, seen).when(
            binomial_tail(middle, trials, rate) <= significance, bounds(middle, seen["high"])).otherwise(
            bounds(seen["low"], middle))

    return F.aggregate(F.sequence(F.lit(1), F.lit(63)), bounds(F.lit(-1), F.ceil(trials * rate)), halve,
                       lambda seen: seen["low"])


def choose_cutoffs(labelled: DataFrame, limit: float, error: float) -> DataFrame:
    """``(stratum, <a cutoff for each rule>)`` from good documents' rates.

    ``labelled`` has ``stratum`` and a column for each rule. All rules together
    reject at most ``limit`` of a stratum's good documents, except with
    probability ``error`` over all strata. A null cutoff turns its rule off.
    Strata where nothing is proven, as with too few labels, have no row.
    """
    off = len(CUTOFFS)
    levels = [sum((F.col(rule) > cutoff).cast("int") for cutoff in CUTOFFS).alias(f"{rule}_level") for rule in RULES]
    cells = stored(labelled.groupBy("stratum", *levels).agg(F.count(F.lit(1)).alias("n")), "levels")
    # A set gives each rule the position of its cutoff; the last set, with all rules off, needs no test.
    n_sets = (off + 1) ** len(RULES) - 1
    sets = labelled.sparkSession.range(n_sets).select(*(
        (F.floor(F.col("id") / (off + 1) ** i) % (off + 1)).cast("int").alias(rule) for i, rule in enumerate(RULES)))
    strata = cells.groupBy("stratum").agg(F.sum("n").alias("good")).withColumn("strata", F.count(F.lit(1)).over(Window.partitionBy()))
    allowed = strata.select(F.col("stratum").alias("of"), "good", *(
        most_rejected(F.col("good"), limit, error / (2 * tests * F.col("strata"))).alias(name)
        for name, tests in (("if_even", off), ("if_uneven", n_sets - off))))
    passes = F.lit(True)
    for rule in RULES:
        passes = passes & (F.col(f"{rule}_level") <= F.col(rule))
    tried = cells.join(F.broadcast(sets), passes).groupBy("stratum", *RULES).agg(F.sum("n").alias("passed"))
    even = F.greatest(*RULES) == F.least(*RULES)
    proven = tried.join(F.broadcast(allowed), F.col("stratum").eqNullSafe(F.col("of"))).where(
        F.col("good") - F.col("passed") <= F.when(even, F.col("if_even")).otherwise(F.col("if_uneven")))
    # Of equally strict sets, the one that rejects the fewest good documents.
    order = F.struct(sum(F.col(rule) for rule in RULES).alias("looseness"), (-F.col("passed")).alias("kept"), *RULES)
    cutoffs = F.array(*(F.lit(cutoff) for cutoff in CUTOFFS))
    return proven.groupBy("stratum").agg(F.min(order).alias("best")).select(
        "stratum", *(F.get(cutoffs, F.col(f"best.{rule}")).alias(rule) for rule in RULES))


def judge_quality(docs: DataFrame, labels: DataFrame, limit: float = 0.05, error: float = 0.05, min_words: int = 50,
                  id_column: str = "doc_id", text_column: str = "text", stratum_column: str = "lang") -> DataFrame:
    """Measures and verdict of every row of ``docs``.

    ``labels(id, quality)`` marks good documents with 1. ``base_failed`` marks
    documents of fewer than ``min_words`` words and those with more than half
    their words in repeated 3-word windows; the others are ``kept`` unless a
    rule of their stratum rejects them. Null strata form one of their own. An
    id labelled twice is good only if all its labels say so. Without labels,
    no rule is proven and only the base decides.
    """
    own = docs.select(F.col(id_column).alias("id"), F.col(stratum_column).alias("stratum"),
                      measure(F.col(text_column)).alias("m"))
    flat = own.select("id", "stratum", F.col("m.counts.words").alias("n_words"),
                      *(F.col(f"m.{c}").alias(c) for c in ("word_chars", "n_symbols", "n_dup_lines", "n_exclamations")),
                      F.col("m.counts.repeats").alias("n_repeat_words"))
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(flat.select("id", "stratum", *(F.col(c).cast("bigint").alias(c) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_exclamations")),
        failed.alias("base_failed")), "measures")
    rates = {rule: F.coalesce(F.try_divide(F.col(count), F.col("n_words")), F.lit(0.0)) for rule, count in RULES.items()}
    good = labels.groupBy(F.col(id_column).alias("id")).agg(F.min("quality").alias("quality")).where("quality = 1")
    holdout = measured.where("not base_failed").join(good, "id").select("stratum", *(r.alias(n) for n, r in rates.items()))
    cutoffs = stored(choose_cutoffs(holdout, limit, error), "cutoffs").withColumnRenamed("stratum", "of")
    judged = measured.join(cutoffs, F.col("stratum").eqNullSafe(F.col("of")), "left")
    rejected = F.lit(False)
    for rule, rate in rates.items():
        rejected = rejected | F.coalesce(rate > F.col(rule), F.lit(False))
    return judged.select(F.col("id").alias(id_column), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                         "n_repeat_words", "base_failed", (~F.col("base_failed") & ~rejected).alias("kept"))
