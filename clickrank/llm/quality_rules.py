"""Judging text quality by rules that vote, weighed by their estimated accuracies.

Each rule looks at one figure of a text and votes for good or bad, or abstains in
between. How far each rule can be trusted is estimated without labels: an
expectation-maximisation over the vote patterns of all texts finds the accuracies
under which the votes are likeliest. A text is kept if it is probably good, given
its votes; one doubtful figure alone doesn't reject it.

Built-in expressions only. The vote patterns are counted on the cluster; there are
at most three to the power of the number of rules, whatever the corpus.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickrank.sources.tables import table_path
from clickrank.workspace import new_location

SYMBOLS = "#*$%&|<>"
_GAP = r"[\x20\x09-\x0D]+"
_WHITE = " \t\n\x0b\x0c\r"


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good`` of a figure, bad from ``bad`` on, and abstains in between."""

    name: str
    figure: str
    good: float
    bad: float

    def vote(self) -> Column:
        x = F.expr(self.figure)
        return F.when(x <= self.good, 1).when(x >= self.bad, -1).otherwise(0).alias(self.name)


#: The figures are shares of a text's words, lines or characters; a text without words has none and every rule abstains.
RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", good=0.005, bad=0.03),
    Rule("symbols_by_word", "try_divide(n_symbols, n_words)", good=0.05, bad=0.2),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", good=0.1, bad=0.35),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", good=0.2, bad=0.5),
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 5.5)", good=2, bad=4),
)
#: Votes that each rule is taken to have cast for and against before any are counted, and the share of good texts at the start.
PRIOR_VOTES = {"right": 4.0, "wrong": 1.0, "good": 0.8}


def text_figures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What the rules look at, one row for each row of ``docs``.

    ``n_words`` (runs without ASCII white space), ``word_chars`` (characters in
    them), ``n_symbols`` (of ``SYMBOLS``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (such lines equal to an earlier one) and ``n_repeat_words``
    (words in runs of three words that the text has twice or more). A missing text
    is an empty one. Runs are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    split = docs.select(
        F.col(id_col).alias("id"),
        F.array_remove(F.split(text, _GAP), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_WHITE)) != "").alias("lines"),
        (F.octet_length(text) - F.octet_length(plain)).cast("bigint").alias("n_symbols"),
    )
    counted = split.select(
        "id",
        F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"),
        "n_symbols",
        F.size("lines").cast("bigint").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"),
    )
    three = F.transform("hashes", lambda x, i: F.xxhash64(x, F.get("hashes", i + 1), F.get("hashes", i + 2)))
    runs = counted.withColumn("runs", F.slice(three, F.lit(1), F.greatest(F.size("hashes") - 2, F.lit(0)))).drop("hashes")
    # Most texts repeat no run; the others sort theirs to find equal neighbours.
    repeats = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = runs.withColumn("placed", F.when(repeats, F.sort_array(F.transform("runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))))).drop("runs")
    twice = F.filter("placed", lambda p, i: (p["run"] == F.get("placed", i - 1)["run"]) | (p["run"] == F.get("placed", i + 1)["run"]))
    starts = placed.withColumn("starts", F.sort_array(F.transform(twice, lambda p: p["at"]))).drop("placed")
    covered = F.transform("starts", lambda at, i: F.least(F.coalesce(F.get("starts", i + 1) - at, F.lit(3)), F.lit(3)))
    n_repeat = F.coalesce(F.aggregate(covered, F.lit(0), lambda a, b: a + b), F.lit(0)).cast("bigint")
    return starts.withColumn("n_repeat_words", n_repeat).drop("starts").withColumnRenamed("id", id_col)


def vote_weights(patterns: dict[tuple[int, ...], int], rounds: int = 100) -> dict[tuple[int, ...], float]:
    """The probability that a text is good for each vote pattern, from the patterns' counts.

    Expectation-maximisation over two kinds of text. In each kind every rule has its
    own rates of voting good, bad and abstaining, so that a vote that is rare among
    good texts weighs more than one that both kinds get. Starts from the belief that
    a bad vote is right more often than not.
    """
    total, n_rules = sum(patterns.values()), len(next(iter(patterns), ()))
    right, wrong = PRIOR_VOTES["right"], PRIOR_VOTES["wrong"]
    good = {p: 0.1 if -1 in p else 0.9 for p in patterns}
    for _ in range(rounds):
        weight = {True: sum(n * good[p] for p, n in patterns.items())}
        weight[False] = total - weight[True]
        rates = []
        for rule in range(n_rules):
            cast = {(kind, vote): (right if (vote > 0) == kind else wrong) if vote else 1.0 for kind in (True, False) for vote in (-1, 0, 1)}
            for p, n in patterns.items():
                cast[True, p[rule]] += n * good[p]
                cast[False, p[rule]] += n * (1 - good[p])
            rates.append({key: x / (weight[key[0]] + right + wrong + 1) for key, x in cast.items()})
        share = (weight[True] + right * PRIOR_VOTES["good"]) / (total + right)
        odds = {p: math.log(share / (1 - share)) + sum(math.log(r[True, v] / r[False, v]) for r, v in zip(rates, p, strict=True)) for p in patterns}
        new = {p: 1 / (1 + math.exp(-max(min(x, 500), -500))) for p, x in odds.items()}
        done = max((abs(new[p] - good[p]) for p in patterns), default=0) < 1e-9
        good = new
        if done:
            break
    return good


def judge_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The figures of every text with ``quality``, the probability that it is good.

    One row for each row of ``docs``; a text without words gets the verdict of a text
    on which every rule abstains. The figures are written to the checkpoint folder
    once, as the votes of all texts are needed before any can be weighed.
    """
    spark, path = docs.sparkSession, new_location(docs.sparkSession, "figures")
    text_figures(docs, id_col, text_col).write.parquet(path)
    pattern = F.array(*(rule.vote() for rule in rules))
    voted = spark.read.parquet(path).withColumn("votes", pattern)
    counts = {tuple(r["votes"]): r["count"] for r in voted.groupBy("votes").count().collect()}  # at most 3 ** len(rules) rows
    quality = F.lit(None).cast("double")
    for votes, chance in vote_weights(counts).items():
        quality = F.when(F.col("votes") == F.array(*map(F.lit, votes)), F.lit(chance)).otherwise(quality)
    return voted.withColumn("quality", quality)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are worth keeping, with the figures that the rules looked at.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in
    repeated runs), ``kept`` (not failed, and more likely good than not) and ``quality``.
    """
    judged = judge_quality(spark.read.parquet(table_path(data_dir, "documents")))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    figures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return judged.select("doc_id", *figures, failed.alias("base_failed"), (~failed & (F.col("quality") >= 0.5)).alias("kept"), "quality")
