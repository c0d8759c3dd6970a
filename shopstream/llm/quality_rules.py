"""Quality rules whose cutoffs are certified on labelled documents, in DataFrame functions only.

Each rule rejects texts in which one measure is above a cutoff. Labelled good
documents of each length stratum show how often a cutoff rejects wrongly; a
cutoff counts as safe only if an exact binomial test says that its rate of false
rejections is below the rule's share of the allowed risk. Cutoffs are tested from
the loosest on and testing stops at the first that fails, and the error level is
divided by the number of rules and strata, so that all chosen cutoffs are safe
together with the stated confidence.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Good documents that all rules together may reject, and the chance that this fails.
RISK, ERROR = 0.04, 0.05
#: Words from which a text belongs to the next stratum.
STRATA = (0, 200, 1000)
MIN_WORDS, MAX_REPEATED_SHARE = 50, 0.5
#: Each rule's measure, over the columns of ``measured``.
RULES = {
    "symbols": "n_symbols / n_words",
    "capitals": "n_capitals / word_chars",
    "repeated_lines": "n_dup_lines / n_lines",
    "repeated_words": "n_repeat_words / n_words",
}
CUTOFFS = [round(0.02 * i, 2) for i in range(1, 50)]


def kept_chars(text: Column, pattern: str) -> Column:
    """How many characters of the text the pattern does not remove."""
    return F.length(F.regexp_replace(text, pattern, "")).cast("long")


def measured(rows: DataFrame) -> DataFrame:
    """Add n_words, word_chars, n_symbols, n_capitals, n_lines, n_dup_lines and n_repeat_words.

    Lines are those with a word. A word is repeated if one of its windows of three
    words occurs twice or more in the text. Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    rows = rows.withColumns({
        "_words": F.array_remove(F.split(text, r"[ \t-\r]+"), ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
        "word_chars": kept_chars(text, r"[ \t-\r]+"),
        "n_symbols": kept_chars(text, r"[^#*$%&|<>]+"),
        "n_capitals": kept_chars(text, r"\P{Lu}+"),
    })
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_windows": F.transform(
            F.slice("_words", F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0))),
            lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2)),
        ),
    }).drop("_words", "_lines")
    # Equal windows stand side by side once sorted; few texts have any.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    places = F.transform("_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))
    rows = rows.withColumn("_sorted", F.when(repeats, F.sort_array(places))).drop("_windows")
    again = F.filter(
        "_sorted",
        lambda x, i: (x["window"] == F.get("_sorted", i + 1)["window"])
        | ((i > 0) & (x["window"] == F.get("_sorted", F.greatest(i - 1, F.lit(0)))["window"])),
    )
    rows = rows.withColumn("_again", F.sort_array(F.transform(again, lambda x: x["at"]))).drop("_sorted")
    covered = F.aggregate(
        "_again",
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("words")),
        lambda seen, at: F.struct(
            (at + 3).alias("end"), (seen["words"] + at + 3 - F.greatest(seen["end"], at)).alias("words")
        ),
        lambda seen: seen["words"],
    )
    return rows.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("_again")


def stratum() -> Column:
    return reduce(lambda low, words: low + (F.col("n_words") >= words).cast("int"), STRATA[1:], F.lit(0))


def binomial_tail(most: Column, trials: Column, rate: float) -> Column:
    """P(X <= most) for X of so many trials at the given rate, summed in logarithms."""
    odds = F.lit(rate / (1 - rate))

    def add(state: Column, k: Column) -> Column:
        term = state["term"] + F.log((trials - k + 1) / k * odds)
        high, low = F.greatest(state["sum"], term), F.least(state["sum"], term)
        return F.struct(term.alias("term"), (high + F.log1p(F.exp(low - high))).alias("sum"))

    first = trials * F.log1p(F.lit(-rate))
    counts = F.filter(F.sequence(F.lit(0).cast("long"), most), lambda k: k > 0)
    return F.exp(F.aggregate(counts, F.struct(first.alias("term"), first.alias("sum")), add, lambda s: s["sum"]))


def fit_cutoffs(sample: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """The chosen cutoff per stratum and rule, from (text, label) rows; label 1 is good.

    Of the safe cutoffs the one that rejects most poor texts is chosen, the loosest
    of equal ones. A rule without a safe cutoff in a stratum, or one that rejects
    no poor text there, has no row and rejects nothing.
    """
    return cutoffs_of(measured(sample), risk, error)


def cutoffs_of(sample: DataFrame, risk: float = RISK, error: float = ERROR) -> DataFrame:
    """``fit_cutoffs`` for rows that have their measures and a label."""
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.expr(share).alias("share")) for name, share in RULES.items()])
    cutoffs = F.array(*map(F.lit, CUTOFFS))
    shares = sample.where("n_words > 0").select(stratum().alias("stratum"), "label", F.inline(rules))
    # How many cutoffs a text exceeds says which ones reject it.
    exceeded = shares.withColumn("exceeded", F.size(F.filter(cutoffs, lambda c: F.col("share") > c)))
    counts = exceeded.groupBy("stratum", "rule", "exceeded").agg(
        F.count_if(F.col("label") == 1).alias("good"), F.count_if(F.col("label") != 1).alias("poor")
    )
    steps = counts.select("stratum", "rule").distinct().withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(CUTOFFS)))))
    rejected = steps.join(counts, ["stratum", "rule"]).groupBy("stratum", "rule", "step").agg(
        F.sum("good").alias("trials"),
        F.sum(F.when(F.col("exceeded") >= F.col("step"), F.col("good")).otherwise(0)).alias("wrong"),
        F.sum(F.when(F.col("exceeded") >= F.col("step"), F.col("poor")).otherwise(0)).alias("caught"),
    )
    tail = binomial_tail(F.col("wrong"), F.col("trials"), risk / len(RULES))
    passed = rejected.withColumn("passed", tail <= error / len(RULES) / len(STRATA))
    before = Window.partitionBy("stratum", "rule").orderBy(F.desc("step"))
    safe = passed.withColumn("safe", F.min("passed").over(before)).where("safe and caught > 0")
    best = safe.groupBy("stratum", "rule").agg(F.max_by("step", F.struct(F.col("caught") - F.col("wrong"), "step")).alias("step"))
    return best.select("stratum", "rule", F.get(cutoffs, F.col("step") - 1).alias("cutoff"))


def apply_rules(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """Add the measures, base_failed, and kept: false where a rule rejects the text.

    ``base_failed`` marks texts under 50 words, or with more than half of their
    words repeated; they are never kept. ``cutoffs`` has at most one row per
    stratum and rule, so it is broadcast.
    """
    return judged(measured(rows), cutoffs)


def judged(rows: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``apply_rules`` for rows that have their measures."""
    chosen = cutoffs.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff"))
    chosen = chosen.select(F.col("stratum").alias("_stratum"), *[F.col(rule).alias(f"_{rule}") for rule in RULES])
    rows = rows.withColumn("_of", stratum())
    rows = rows.join(F.broadcast(chosen), F.col("_of") == F.col("_stratum"), "left")
    rejected = reduce(Column.__or__, [F.coalesce(F.expr(share) > F.col(f"_{rule}"), F.lit(False)) for rule, share in RULES.items()])
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED_SHARE * F.col("n_words"))
    rows = rows.withColumns({"base_failed": failed, "kept": ~failed & ~rejected})
    return rows.drop("_of", "_stratum", *[f"_{rule}" for rule in RULES])
