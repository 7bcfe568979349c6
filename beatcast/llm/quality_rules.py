"""Rule-based text filtering as a short-circuit cascade, in DataFrame functions only.

On a sample, each rule's cost and the share of texts it rejects are estimated. Rules are
then tried in order of rejection per cost, and a text that one of them rejects is not
shown to the later ones. The order changes what a run costs, never its verdicts.
"""

from __future__ import annotations

import time
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.tables import corpus_table, stored
from beatcast.llm.words import SPACES, bound, word_array, word_count

FEWEST_WORDS = 50
# Percent of a text's words that repeated three-word windows may cover.
MOST_REPEATED = 50
# Texts on which costs and selectivities are estimated, about.
SAMPLE_DOCS = 2000

# What rejects a text, as SQL over the text and the counts of ``with_text_counts``.
RULES = {
    "symbols": "10 * n_symbols > n_words",
    "word_length": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "2 * n_dup_lines > size(split(text, '\\n'))",
    "capitals": r"2 * regexp_count(text, r'\p{Lu}') > regexp_count(text, r'\p{L}')",
    "few_letters": r"2 * regexp_count(text, r'\p{L}') < word_chars",
}


def repeated_words(text: Column, width: int = 3) -> Column:
    """Number of words inside windows of ``width`` words that the text holds twice or more.

    Windows are hashed and sorted together with their positions, each pair packed into
    one long, so that equal windows end up side by side; neighbours are then compared
    word by word. The work is that of one sort, however often a window is repeated.
    """

    def hash_of(packed: Column, split: Column) -> Column:
        return F.call_function("shiftrightunsigned", packed, split["bits"])

    def position(packed: Column, split: Column) -> Column:
        return packed.bitwiseAND(split["mask"]).cast("int")

    def sorted_windows(words: Column, split: Column) -> Column:
        def packed(at: Column) -> Column:
            window = F.xxhash64(*[F.get(words, at + k) for k in range(width)])
            return F.call_function("shiftleft", window, split["bits"]).bitwiseOR(at.cast("long"))

        return F.sort_array(F.transform(F.sequence(F.lit(0), F.size(words) - width), packed))

    def repeated(windows: Column, words: Column, split: Column) -> Column:
        def same(one: Column, other: Column) -> Column:
            # Windows of equal hash bits are compared word by word.
            equal = hash_of(one, split) == hash_of(other, split)
            for k in range(width):
                equal = equal & (F.get(words, position(one, split) + k) == F.get(words, position(other, split) + k))
            return F.coalesce(equal, F.lit(False))

        found = F.filter(windows, lambda x, i: same(x, F.get(windows, i - 1)) | same(x, F.get(windows, i + 1)))
        return F.sort_array(F.transform(found, lambda x: position(x, split)))

    def covered(starts: Column) -> Column:
        return F.aggregate(
            starts,
            F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
            lambda state, at: F.struct(
                (state["words"] + F.least(F.lit(width), at - state["last"])).alias("words"), at.alias("last")
            ),
            lambda state: state["words"],
        )

    def count(words: Column) -> Column:
        bits = F.length(F.bin(F.size(words)))
        mask = F.call_function("shiftleft", F.lit(1).cast("long"), bits) - 1
        of_words = bound(
            F.struct(bits.alias("bits"), mask.alias("mask")),
            lambda split: bound(sorted_windows(words, split), lambda windows: covered(repeated(windows, words, split))),
        )
        return F.when(F.size(words) > width, of_words).otherwise(0)

    return bound(word_array(text), count).cast("long")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text) with the counts that the rules use.

    ``word_chars`` counts characters in words, ``n_dup_lines`` lines with a word that equal
    an earlier line. A null text counts as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\x0c\r"))) > 0)
    return docs.select(
        "doc_id",
        text.alias("text"),
        word_count(text).alias("n_words"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        repeated_words(text).alias("n_repeat_words"),
    )


def rule_order(sample: DataFrame, rules: Mapping[str, str]) -> list[str]:
    """Names of ``rules``, those that reject most of ``sample`` per second first.

    The time of a run without any rule is taken off, and the quickest of three runs counts.
    """

    def run(rule: Column) -> tuple[float, int]:
        took, rejected = float("inf"), 0
        for _ in range(3):
            began = time.perf_counter()
            rejected = sample.agg(F.count_if(rule)).first()[0]
            took = min(took, time.perf_counter() - began)
        return took, rejected

    idle = run(F.lit(False))[0]
    worth = {}
    for name, rule in rules.items():
        took, rejected = run(F.expr(rule))
        worth[name] = rejected / max(took - idle, 1e-3)
    return sorted(rules, key=lambda name: (-worth[name], name))


def rejected_by(rules: Mapping[str, str], order: list[str]) -> Column:
    """Name of the first rule in ``order`` that rejects a row, else null.

    Spark works out the arguments of ``coalesce`` one by one and stops at the first that
    is not null, so later rules cost nothing for a rejected row.
    """
    return F.coalesce(*[F.when(F.expr(rules[name]), F.lit(name)) for name in order], F.lit(None).cast("string"))


def filter_by_rules(docs: DataFrame, rules: Mapping[str, str] = RULES, sample_docs: int = SAMPLE_DOCS) -> DataFrame:
    """Rows (doc_id, counts, base_failed, kept), one per document.

    ``base_failed`` marks texts that are too short or repeat themselves, null and empty
    texts among them; those skip the cascade. Repeated rows get the same verdict each.
    """
    share = min(1.0, sample_docs / max(docs.count(), 1))
    sample = stored(with_text_counts(docs.sample(share, seed=3)), "rule-sample")
    order = rule_order(sample, rules)
    failed = (F.col("n_words") < FEWEST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    judged = with_text_counts(docs).withColumn("base_failed", failed)
    kept = F.when(F.col("base_failed"), False).otherwise(rejected_by(rules, order).isNull())
    return judged.withColumn("kept", kept).drop("text")


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text counts of every document and whether it passes the quality rules."""
    return filter_by_rules(corpus_table(spark, data_dir, "documents"))
