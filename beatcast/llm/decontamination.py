"""Finding benchmark passages in documents with a prefix-filtered set join.

A benchmark item is cut into windows of ten words, and a document is contaminated where a
whole window occurs in it. A window can only occur where all of its words do, so one of
them is enough to find every candidate: its prefix, the word that the corpus holds least
often. Documents and windows are joined on that word alone; the word's place in the window
says where the window would have to start, which must leave room for its length, and the
words there are then compared one by one.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from beatcast.llm.tables import corpus_table, fits_broadcast, stored

WINDOW_WORDS = 10
# Between words: ASCII characters other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def benchmark_words(text: Column) -> Column:
    """Words in order, A-Z lower-cased; an empty array for a null text or one without words."""
    lowered = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    words = F.filter(F.split(lowered, BETWEEN), lambda word: word != "")
    return F.coalesce(words, F.array().cast("array<string>"))


def item_windows(items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Rows (window, item_ids): every distinct window and the items that hold it.

    An item of fewer words is one window; an item without words has none. Items share
    windows where their texts do.
    """
    words = items.select("item_id", benchmark_words(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - length, F.lit(0)))
    return (
        words.select("item_id", "words", F.explode(starts).alias("start"))
        .select("item_id", F.slice("words", F.col("start") + 1, F.lit(length)).alias("window"))
        .distinct()
    )


def document_words(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, print, words, place, word): every word of every document with its place."""
    return split_documents(docs).select("doc_id", "print", "words", F.posexplode("words").alias("place", "word"))


def split_documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", text_print().alias("print"), benchmark_words(F.col("text")).alias("words"))


def text_print() -> Column:
    """Tells apart documents that share a doc_id."""
    return F.xxhash64("text")


def window_prefixes(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (window, word, offset): each distinct window with its rarest word in the corpus.

    Ties go to the word that comes first by name, and to its first place in the window.
    """
    distinct = windows.select("window").distinct()
    parts = distinct.select("window", F.posexplode("window").alias("offset", "word"))
    vocabulary = stored(parts.select("word").distinct(), "benchmark-words")
    words = document_words(docs).select("word")
    if fits_broadcast(vocabulary, "word"):
        words = words.join(F.broadcast(vocabulary), "word")
    counts = words.groupBy("word").agg(F.count("*").alias("n"))
    ranked = parts.join(counts, "word", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    rarest = ranked.groupBy("window").agg(F.min(F.struct("n", "word", "offset")).alias("first"))
    # A window with a word that no document holds cannot occur.
    return rarest.where("first.n > 0").select("window", "first.word", "first.offset")


def window_occurrences(docs: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Rows (doc_id, print, start, window): every place where a window occurs in a document.

    Where the windows fit on every executor, a document's words are at hand when they are
    compared. Otherwise the candidates are found without them and meet the document again.
    """
    start = (F.col("place") - F.col("offset")).alias("start")
    fits = (F.col("start") >= 0) & (F.col("start") + F.size("window") <= F.col("n_words"))
    equal = F.slice("words", F.greatest("start", F.lit(0)) + 1, F.size("window")) == F.col("window")
    prefixes = prefixes.withColumnRenamed("word", "prefix")
    places = document_words(docs).withColumn("n_words", F.size("words"))
    if fits_broadcast(prefixes, "window"):
        met = places.join(F.broadcast(prefixes), F.col("word") == F.col("prefix"))
        return met.select("*", start).where(fits & equal).select("doc_id", "print", "start", "window")
    met = places.drop("words").join(prefixes, F.col("word") == F.col("prefix")).select("*", start).where(fits)
    candidates = met.select(F.struct("doc_id", "print").alias("owner"), "start", "window")
    same = F.col("doc_id").eqNullSafe(F.col("owner.doc_id")) & (F.col("print") == F.col("owner.print"))
    return candidates.join(split_documents(docs), same).where(equal).select("doc_id", "print", "start", "window")


def hit_words(spans: Column) -> Column:
    """Words covered by an array of structs (start, stop) that may overlap."""
    return F.aggregate(
        F.array_sort(spans),
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("upto")),
        lambda state, span: F.struct(
            (state["words"] + F.greatest(span["stop"] - F.greatest(span["start"], state["upto"]), F.lit(0))).alias("words"),
            F.greatest(state["upto"], span["stop"]).alias("upto"),
        ),
        lambda state: state["words"],
    )


def benchmark_hits(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Rows (marked, start, window): every place where a window occurs.

    ``marked`` has the document's doc_id and the print of its text.
    """
    prefixes = stored(window_prefixes(docs, windows), "benchmark-prefixes")
    places = window_occurrences(docs, prefixes).distinct()
    return places.select(F.struct("doc_id", "print").alias("marked"), "start", "window")


def contamination_marks(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Rows (marked, n_hit, item_ids) for the documents that hold a window of an item."""
    windows = stored(item_windows(items, length), "benchmark-windows")
    found = stored(benchmark_hits(docs, windows), "benchmark-hits")
    spans = found.select("marked", F.struct("start", (F.col("start") + F.size("window")).alias("stop")).alias("span")).distinct()
    hits = spans.groupBy("marked").agg(hit_words(F.collect_list("span")).alias("n_hit"))
    named = found.select("marked", "window").distinct().join(windows, "window").select("marked", F.col("item_id").cast("string")).distinct()
    listed = named.groupBy("marked").agg(F.array_sort(F.collect_list("item_id")).alias("item_ids"))
    return stored(hits.join(listed, "marked", "left"), "contaminated-documents")


def is_marked(doc_id: Column, text: Column) -> Column:
    return doc_id.eqNullSafe(F.col("marked.doc_id")) & (F.xxhash64(text) == F.col("marked.print"))


def find_contamination(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """Rows (doc_id, n_words, n_hit, item_ids), one per document.

    ``n_hit`` counts the words inside any occurrence of an item's window and ``item_ids``
    lists the items with such windows, as strings in order. Null texts have no words.
    Repeated rows get the same figures each; repeated items count once. Without
    items, or in an empty table, nothing is hit.
    """
    joined = docs.select("doc_id", "text").join(
        contamination_marks(docs, items, length), is_marked(F.col("doc_id"), F.col("text")), "left"
    )
    return joined.select(
        "doc_id",
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
    )


def without_contaminated(docs: DataFrame, items: DataFrame, length: int = WINDOW_WORDS) -> DataFrame:
    """The documents in which no window of an item occurs, with their columns unchanged."""
    windows = stored(item_windows(items, length), "benchmark-windows")
    marks = stored(benchmark_hits(docs, windows).select("marked").distinct(), "contaminated-documents")
    rows = docs.select(F.struct("*").alias("row"))
    return rows.join(marks, is_marked(F.col("row.doc_id"), F.col("row.text")), "left_anti").select("row.*")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document belong to benchmark passages, and of which items."""
    found = find_contamination(corpus_table(spark, data_dir, "documents"), corpus_table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
