"""Documents that hold passages of benchmark items, found by winnowing.

Every text is read as words.  Of each run of ten words only the smallest hash of its
five-word grams is kept as a fingerprint, so two texts that share ten words in a row always
share a fingerprint.  Documents that meet the benchmark in a fingerprint are then compared
window by window, which extends each hit to all the words that it covers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hourcast.llm.stored import row_key, store, wanted_rows
from hourcast.sources.tables import read_table

WINDOW = 10  # words of an item that count as a leak when they occur in a row
GRAM = 5  # words of a hashed gram; a window holds WINDOW - GRAM + 1 of them
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: str) -> Column:
    """Runs of ASCII letters, digits and characters beyond ASCII, A-Z lower-cased."""
    lowered = F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, UPPER.lower())
    return F.array_remove(F.split(lowered, SEPARATORS), "")


def _runs(items: str, length: int, of_run) -> Column:
    """``of_run`` of the ``length`` neighbouring entries that start at each place of an array."""
    whole = F.col(items)
    starts = F.slice(whole, 1, F.greatest(F.size(whole) - (length - 1), F.lit(0)))
    return F.transform(starts, lambda first, i: of_run(first, *(F.get(whole, i + k) for k in range(1, length))))


def with_fingerprints(texts: DataFrame) -> DataFrame:
    """Add ``fingerprints``, the distinct winnowed hashes of ``words``; none below ten words."""
    hashed = texts.withColumn("_hashes", F.transform("words", lambda w: F.xxhash64(w)))
    grams = hashed.withColumn("_grams", _runs("_hashes", GRAM, F.xxhash64))
    return grams.withColumn("fingerprints", F.array_distinct(_runs("_grams", WINDOW - GRAM + 1, F.least))).drop("_hashes", "_grams")


def windows_of(length: int) -> Column:
    """Hash of every run of ``length`` entries of ``words``."""
    whole = F.col("words")
    starts = F.sequence(F.lit(1), F.size(whole) - (length - 1))
    return F.when(F.size(whole) >= length, F.transform(starts, lambda i: F.xxhash64(F.slice(whole, i, length))))


def item_windows(items: DataFrame, length: int) -> DataFrame:
    """Per distinct window hash the items that hold it."""
    hashes = items.select(F.col("item_id").cast("string").alias("item"), F.explode(windows_of(length)).alias("window"))
    return hashes.groupBy("window").agg(F.collect_set("item").alias("items"))


def leaks(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document occurs in the benchmark.

    Returns per document its ``key`` (see ``row_key``), ``doc_id``, ``n_words``, ``n_hit``
    (words inside any shared window) and ``items`` (sorted ids of the items they come from).
    An item of fewer than ten words is one window of its own length; one without words is
    ignored.  Null texts have no words.  Rows equal in id and text are one document.
    """
    items = benchmark.select("item_id", words_of("text").alias("words")).where(F.size("words") > 0)
    items = store(items.withColumn("length", F.least(F.size("words"), F.lit(WINDOW))), "benchmark_words")
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())  # ten values at most

    documents = documents.select("doc_id", "text")
    texts = documents.select("doc_id", row_key().alias("key"), words_of("text").alias("words"))
    # Outer explodes throughout: for others Spark tests each array first, computing it twice.
    marks = with_fingerprints(items.where(F.col("length") == WINDOW)).select(F.explode_outer("fingerprints").alias("mark")).where("mark is not null").distinct()
    marked = with_fingerprints(texts).select("key", F.size("words").alias("n_words"), F.explode_outer("fingerprints").alias("mark"))
    met = marked.join(marks.withColumn("met", F.lit(True)), "mark", "left")
    summary = store(met.groupBy("key").agg(F.first("n_words").cast("long").alias("n_words"), F.coalesce(F.bool_or("met"), F.lit(False)).alias("met")), "winnowed")

    suspects = wanted_rows(documents, row_key(), summary.where("met").select("key"))
    hits = None
    for length in lengths:
        among = suspects if length == WINDOW else documents
        placed = among.select(row_key().alias("key"), words_of("text").alias("words")).select("key", F.posexplode_outer(windows_of(length)).alias("start", "window"))
        found = placed.join(item_windows(items.where(F.col("length") == length), length), "window")
        found = found.select("key", F.struct("start", (F.col("start") + length).alias("end")).alias("span"), "items")
        hits = found if hits is None else hits.union(found)
    if hits is None:
        return summary.select("key", "key.id", "n_words", F.lit(0).cast("long").alias("n_hit"), F.array().cast("array<string>").alias("items")).withColumnRenamed("id", "doc_id")

    # Spans in order of their start: each adds what lies beyond the furthest end so far.
    covered = F.aggregate(
        F.array_sort("spans"),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda seen, s: F.struct(
            F.greatest(seen["end"], s["end"]).alias("end"),
            (seen["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(seen["end"], s["start"]))).alias("n"),
        ),
        lambda seen: seen["n"],
    )
    per_document = hits.groupBy("key").agg(F.collect_set("span").alias("spans"), F.collect_set("items").alias("items"))
    per_document = per_document.select("key", covered.cast("long").alias("n_hit"), F.array_sort(F.array_distinct(F.flatten("items"))).alias("items"))
    return summary.join(per_document, "key", "left").select(
        "key", F.col("key.id").alias("doc_id"), "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold benchmark passages, how many of their words, and from which items."""
    found = leaks(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
