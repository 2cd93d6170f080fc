"""Quality rules whose cutoffs keep false rejections of good documents below a stated rate.

Method: risk-controlled thresholds. Each rule has a measure that is high for poor text and a list
of cutoffs. For each stratum (language), labelled documents show how many good ones a cutoff
would reject. The exact binomial distribution tells whether the true rate can be above
``MAX_FALSE_REJECTIONS`` shared out over the rules. The lowest cutoff for which this is ruled out
is used; the error level is divided by the number of all tests (Bonferroni), so that all chosen
cutoffs hold at once. A stratum with too few labels to show it gets no cutoff for that rule.

Besides, texts fail that have fewer than 20 words or that repeat more than 30 % of their words in
runs of eight. Everything runs as DataFrame functions. A null text has no words and fails; a null
stratum is a stratum; repeated rows are judged each.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.tables import saved

MAX_FALSE_REJECTIONS = 0.05
ERROR_LEVEL = 0.05
#: Strata with the most labels; others get no cutoffs.
MOST_STRATA = 1000
FEWEST_WORDS = 20
MOST_REPEATED_PERCENT = 30
REPEAT_WINDOW = 8

#: Measures of poor text, as SQL over the counts, with their cutoffs.
RULES: dict[str, tuple[str, list[float]]] = {
    "symbols per word": ("n_symbols / n_words", [0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5, 2.0]),
    "exclamation marks per word": ("n_exclamations / n_words", [0.1, 0.2, 0.3, 0.5, 0.75, 1.0, 1.5]),
    "capitals per character": ("n_capitals / word_chars", [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8]),
    "characters per word": ("word_chars / n_words", [8, 10, 12, 15, 20, 30]),
    "repeated lines": ("n_dup_lines / n_lines", [0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.8]),
}


def _repeated_words(docs: DataFrame) -> DataFrame:
    """Add n_repeat_words, the words in runs of eight that the text has twice or more."""
    docs = docs.withColumn("runs", F.transform("words", lambda w: F.xxhash64(w)))
    step = 1
    while step < REPEAT_WINDOW:
        left = F.size("runs") - step
        docs = docs.withColumn("runs", F.when(left > 0, F.zip_with(F.slice("runs", 1, left), F.slice("runs", step + 1, left), lambda a, b: F.xxhash64(a, b))))
        step *= 2
    # Most texts repeat no run; only the others are sorted.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    docs = docs.withColumn("runs", F.when(repeats, F.array_sort(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at"))))))
    run = lambda i: F.get("runs", i)["run"]
    docs = docs.withColumn("runs", F.array_sort(F.transform(F.filter("runs", lambda x, i: (x["run"] == F.coalesce(run(i - 1), F.bitwise_not(x["run"]))) | (x["run"] == F.coalesce(run(i + 1), F.bitwise_not(x["run"])))), lambda x: x["at"])))
    covered = F.aggregate("runs", F.struct(F.lit(0).alias("n"), F.lit(-REPEAT_WINDOW).alias("at")), lambda s, at: F.struct((s["n"] + F.least(F.lit(REPEAT_WINDOW), at - s["at"])).alias("n"), at.alias("at")))
    return docs.withColumn("n_repeat_words", F.coalesce(covered["n"], F.lit(0)).cast("long")).drop("runs")


def text_counts(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """Counts for each text: words, their characters, symbols, repeated lines and words."""
    text_of = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"), text_of.alias("text"))
    length = lambda gone: (F.length("text") - F.length(F.translate("text", gone, ""))).cast("long")
    rows = rows.select(
        "doc_id",
        "stratum",
        F.filter(F.split("text", "[\\x20\\x09-\\x0D]+"), lambda w: w != "").alias("words"),
        F.filter(F.split("text", "\n"), lambda x: F.length(F.translate(x, " \t\n\x0b\x0c\r", "")) > 0).alias("lines"),
        F.length(F.translate("text", " \t\n\x0b\x0c\r", "")).cast("long").alias("word_chars"),
        length("#*$%&|<>").alias("n_symbols"),
        length("!").alias("n_exclamations"),
        (F.length("text") - F.length(F.regexp_replace("text", "\\p{Lu}+", ""))).cast("long").alias("n_capitals"),
    )
    rows = rows.withColumns(
        {
            "n_words": F.size("words").cast("long"),
            "n_lines": F.size("lines").cast("long"),
            "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"),
        }
    ).drop("lines")
    return _repeated_words(rows).drop("words")


def _ruled_out(errors: int, n: int, rate: float, level: float) -> bool:
    """Whether so few errors among n have at most probability ``level`` if the true rate is ``rate``."""
    if not n or errors >= rate * n:
        return False
    log = math.lgamma(n + 1) - math.lgamma(errors + 1) - math.lgamma(n - errors + 1) + errors * math.log(rate) + (n - errors) * math.log1p(-rate)
    # Below the mean each term is smaller than the one above it.
    term, total, k = math.exp(log), 0.0, errors
    while k >= 0 and term > total * 1e-16:
        total += term
        term *= k / (n - k + 1) * (1 - rate) / rate
        k -= 1
    return total <= level


def learn_cutoffs(counts: DataFrame, labels: DataFrame, doc_id: str = "doc_id", good: str = "quality") -> dict[str, dict[str, float]]:
    """Cutoffs by stratum and rule from labelled documents, where ``good`` is 1 for good ones."""
    labels = labels.select(F.col(doc_id).alias("doc_id"), F.col(good).alias("good")).where("good = 1").distinct()
    rejected = [F.count_if(F.expr(f"{sql} > {cutoff}")).alias(f"{i} {cutoff}") for i, (sql, cutoffs) in enumerate(RULES.values()) for cutoff in cutoffs]
    found = counts.where("n_words > 0").join(labels, "doc_id").groupBy("stratum").agg(F.count("*").alias("n"), *rejected)
    found = found.orderBy(F.desc("n"), "stratum").limit(MOST_STRATA).collect()
    level = ERROR_LEVEL / max(1, len(found) * len(rejected))
    chosen: dict[str, dict[str, float]] = {}
    for row in found:
        for i, (rule, (_, cutoffs)) in enumerate(RULES.items()):
            safe = [c for c in cutoffs if _ruled_out(row[f"{i} {c}"], row.n, MAX_FALSE_REJECTIONS / len(RULES), level)]
            if safe:
                chosen.setdefault(row.stratum, {})[rule] = min(safe)
    return chosen


def _rejected(cutoffs: dict[str, dict[str, float]]) -> Column:
    """Whether a rule with a cutoff for the stratum rejects the text."""
    found = F.lit(False)
    for rule, (sql, _) in RULES.items():
        own = [F.lit(x) for stratum, rules in cutoffs.items() if rule in rules for x in (stratum, float(rules[rule]))]
        if own:
            found |= F.coalesce(F.expr(sql) > F.create_map(*own)[F.col("stratum")], F.lit(False))
    return found


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang") -> DataFrame:
    """One row per document with its counts, base_failed and kept."""
    counts = saved(text_counts(docs, doc_id, text, stratum), "counts")
    cutoffs = learn_cutoffs(counts, labels)
    failed = F.expr(f"n_words < {FEWEST_WORDS} or 100 * n_repeat_words > {MOST_REPEATED_PERCENT} * n_words")
    return counts.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & ~_rejected(cutoffs))


def judged_documents(spark, sf_dir: str) -> DataFrame:
    """The verdict on every document, with what it rests on."""
    judged = judge(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
