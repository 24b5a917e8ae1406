"""Removal of lines that repeat across documents.

Lines are compared by the hash of their trimmed, lower-cased text.  The hashes are dealt
out by ranges and sorted by document and position, so that one pass over a range meets the
first occurrence in each document before its others, and counts it alone.  Each hash is cut
into slices of documents, so that a line found everywhere spreads over many tasks.  What
comes back per document is a sparse bitmap of the lines to drop, not text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hourcast.llm.stored import row_key, store
from hourcast.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
BLANKS = " \t\n\x0b\x0c\r"
MIN_DOCUMENTS = 10
WORD_BITS = 64
SLICES = 64  # of the documents that share a line


def line_key(line: Column) -> Column:
    """The line without ASCII blanks at its ends, A-Z lower-cased."""
    return F.translate(F.trim(line, F.lit(BLANKS)), UPPER, UPPER.lower())


def lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def drop_bitmaps(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Per document the lines that ``min_documents`` or more documents share, as a bitmap.

    Returns ``key`` (see ``row_key``) and ``dropped``, a map from word number to 64 bits in
    which bit b of word w stands for line 64 w + b.  Words without a set bit, and documents
    without a dropped line, are left out.  With ``keep_first`` the first document with the
    line keeps it, at its first place.  Blank lines are never dropped.  Rows equal in id and
    text are one document.
    """
    # There is always a line; an inner explode would split every text twice to make sure.
    numbered = documents.select(row_key().alias("key"), F.posexplode_outer(lines(F.col("text"))).alias("position", "line"))
    keyed = numbered.withColumn("line", line_key(F.col("line"))).where(F.col("line") != "")
    # Two independent hashes: 96 bits tell lines apart at any corpus size.  Slices spread a very common line.
    hashed = keyed.select("key", "position", F.struct(F.xxhash64("line").alias("a"), F.hash("line").alias("b")).alias("hash"))
    ranged = store(hashed, "line_hashes").withColumn("slice", F.pmod(F.xxhash64("key"), F.lit(SLICES)).cast("int")).repartitionByRange("hash", "slice")
    # Each range is read once in the order of documents and lines; a document's first row with a line counts it.
    in_order = Window.partitionBy("hash", "slice").orderBy("key", "position")
    before = F.lag(F.struct("key")).over(in_order)
    streamed = ranged.select("*", (before.isNull() | (before["key"] != F.col("key"))).alias("first"))
    counts = streamed.where("first").groupBy("hash", "slice").agg(F.count("*").alias("documents"), F.min(F.struct("key", "position")).alias("origin"))
    shared = counts.groupBy("hash").agg(F.sum("documents").alias("documents"), F.min("origin").alias("origin")).where(F.col("documents") >= min_documents)
    hits = streamed.join(shared.select("hash", "origin"), "hash")
    if keep_first:
        hits = hits.where((F.col("key") != F.col("origin.key")) | (F.col("position") != F.col("origin.position")))
    bits = hits.select(
        "key", F.floor(F.col("position") / WORD_BITS).cast("int").alias("word"), F.expr(f"shiftleft(1L, position % {WORD_BITS})").alias("bit")
    )
    words = bits.repartition("key").groupBy("key", "word").agg(F.bit_or("bit").alias("bits"))
    return words.groupBy("key").agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def is_dropped(bitmap: Column, position: Column) -> Column:
    word = F.try_element_at(bitmap, F.floor(position / WORD_BITS).cast("int"))
    return F.coalesce(F.getbit(word, position % WORD_BITS) == 1, F.lit(False))


def drop_repeated_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, keep_first: bool = False) -> DataFrame:
    """Apply the bitmaps: replaces ``text`` and adds ``n_lines`` and ``n_dropped``.

    The lines left are joined by newlines; a document that loses all of them has the empty
    text.  Null or empty texts count as one empty line and become empty.  Other columns stay.
    """
    bitmaps = drop_bitmaps(documents, min_documents, keep_first)
    columns = [F.col(f"d.`{c}`") for c in documents.columns if c not in ("text", "n_lines", "n_dropped")]
    joined = documents.alias("d").join(bitmaps.alias("b"), row_key("d.doc_id", "d.text") == F.col("b.key"), "left")
    all_lines = lines(F.col("d.text"))
    kept = F.filter(all_lines, lambda line, i: ~is_dropped(F.col("b.dropped"), i))
    n_dropped = F.coalesce(F.aggregate(F.map_values("b.dropped"), F.lit(0), lambda n, w: n + F.bit_count(w)), F.lit(0)).cast("long")
    text = F.when(F.col("b.dropped").isNull(), F.coalesce("d.text", F.lit(""))).otherwise(F.array_join(kept, "\n"))
    return joined.select(*columns, text.alias("text"), F.size(all_lines).cast("long").alias("n_lines"), n_dropped.alias("n_dropped"))


def deduplicated_lines(spark: SparkSession, sf_dir: str, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Digest of every document without the lines that many documents share."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    kept = drop_repeated_lines(documents, min_documents)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
