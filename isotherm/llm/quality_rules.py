"""Quality rules for documents, and for the hosts they come from.

Everything runs as built-in column functions.  A slight breach of a rule may
be chance; on a host that breaks the rule again and again it is not.  A clear
breach is never chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.columns import set_aside

WINDOW_WORDS = 8
LEAST_WORDS = 20
MOST_REPEATED_PERCENT = 30
# A host's rule counts against its documents from this failure rate on.
HOST_RATE = 0.05
# Bounds for how many documents the prior weighs as much as.
PRIOR_DOCUMENTS = (2.0, 1000.0)
# The rules that hosts are judged by; no breach without words.
HOST_RULES = {
    "symbols": "4 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 20 * n_dup_lines > n_words",
}

# Breaches so clear that the document goes on any host.
CLEAR_BREACHES = {
    "symbols": "n_symbols > 2 * n_words",
    "short_words": "2 * word_chars < 3 * n_words",
    "long_words": "word_chars > 100 * n_words",
    "repeated_lines": "n_dup_lines >= 3 and 2 * n_dup_lines >= n_lines",
}


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines, n_repeat_words and base_failed.

    n_lines counts the lines that aren't blank.
    n_repeat_words counts the words inside any window of eight that occurs
    twice or more in the text.  Null reads as empty; columns of these names
    are replaced.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    df = docs.withColumns({"_words": F.array_remove(F.split(text, r"[ \t-\r]+", -1), ""), "_lines": lines})
    df = df.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "_words": F.transform("_words", lambda w: F.xxhash64(w)),
    })
    starts = F.when(F.col("n_words") >= WINDOW_WORDS, F.sequence(F.lit(0), F.size("_words") - WINDOW_WORDS)).otherwise(F.array().cast("array<int>"))
    window = F.transform(starts, lambda i: F.xxhash64(*(F.get("_words", i + k) for k in range(WINDOW_WORDS))))
    df = df.withColumn("_windows", window).drop("_words", "_lines")
    # Sorted with their places, equal windows are neighbours; most texts have none.
    some = F.size(F.array_distinct("_windows")) < F.size("_windows")
    df = df.withColumn("_sorted", F.when(some, F.sort_array(F.transform("_windows", lambda w, i: F.struct(w.alias("w"), i.alias("i"))))))

    def same(e: Column, k: Column) -> Column:
        return F.coalesce(F.get("_sorted", k)["w"] == e["w"], F.lit(False))

    repeated = F.filter("_sorted", lambda e, k: same(e, k - 1) | same(e, k + 1))
    df = df.withColumn("_at", F.sort_array(F.transform(repeated, lambda e: e["i"])))
    reach = F.transform("_at", lambda at, k: F.least(F.lit(WINDOW_WORDS), F.coalesce(F.get("_at", k + 1) - at, F.lit(WINDOW_WORDS))))
    repeats = F.coalesce(F.aggregate(reach, F.lit(0).cast("long"), lambda total, n: total + n), F.lit(0).cast("long"))
    df = df.withColumn("n_repeat_words", repeats).drop("_windows", "_sorted", "_at")
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * F.col("n_words"))
    return df.withColumn("base_failed", failed)


def host_rates(measures: DataFrame, host: str) -> DataFrame:
    """Per host the failure rate of each rule, shrunk toward the rate of all hosts.

    The beta prior of a rule is fitted to the hosts: its mean is the overall
    rate, and its weight follows from how far the hosts' rates spread beyond
    chance.  A null host is a host of its own.
    """
    fails = {rule: F.expr(sql) & (F.col("n_words") > 0) for rule, sql in HOST_RULES.items()}
    sums = measures.groupBy(F.col(host).alias("_host")).agg(F.count("*").alias("n"), *(F.count_if(c).alias(r) for r, c in fails.items()))
    spread = [F.sum(F.col(r) * (F.col(r) - 1)).alias(f"{r}_pairs") for r in HOST_RULES]
    total = sums.agg(F.sum("n").alias("n"), F.sum(F.col("n") * (F.col("n") - 1)).alias("pairs"), *(F.sum(r).alias(r) for r in HOST_RULES), *spread).first()
    rates: list[Column] = []
    for rule in HOST_RULES:
        mean = (total[rule] or 0) / max(total["n"] or 0, 1)
        both = (total[f"{rule}_pairs"] or 0) / max(total["pairs"] or 0, 1)
        variance = max(both - mean * mean, 1e-9)
        weight = min(max(mean * (1 - mean) / variance - 1, PRIOR_DOCUMENTS[0]), PRIOR_DOCUMENTS[1])
        rates.append(((F.col(rule) + mean * weight) / (F.col("n") + weight)).alias(f"{rule}_rate"))
    return sums.select("_host", *rates)


def judged(measures: DataFrame, host: str = "source") -> DataFrame:
    """``measures`` with kept: whether a document passes its own rules and those of its host.

    A document goes when it fails the base rules, breaks a rule clearly, or
    breaks one slightly that its host breaks at a rate of HOST_RATE or more.
    ``measures`` is read twice, so it should be a stored table.  Its other
    columns stay as they are; one named kept is replaced.
    """
    used = [host, "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "base_failed"]
    measures, restore = set_aside(measures, used, ["kept"])
    rates = host_rates(measures, host)
    df = measures.join(rates, F.col(host).eqNullSafe(F.col("_host")), "left")
    broken = F.lit(False)
    for rule, sql in HOST_RULES.items():
        counts = F.expr(CLEAR_BREACHES[rule]) | (F.col(f"{rule}_rate") >= HOST_RATE)
        broken = broken | (F.expr(sql) & (F.col("n_words") > 0) & counts)
    return restore(df.withColumn("kept", ~F.col("base_failed") & ~broken))
