"""Removal of lines that stand in many documents, such as menus and licence notes.

Documents send hashes of their lines, never text. The hashes are dealt out by
range and sorted by document and position, so one pass over each range sees
where a line first occurs and in how many documents. Back comes a small bitmap
for each document that says which of its lines to keep.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingscope.session import cut_lineage

BLANKS = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PLACE = ["id", "version", "at"]


def lines_of(text: str | Column) -> Column:
    """The lines of a text; a null or empty text is one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_key(line: Column) -> Column:
    """What makes two lines equal: the line without blanks at its ends, with A-Z in lower case."""
    bare = F.btrim(line, F.lit(BLANKS))
    return F.when(F.octet_length(bare) == F.char_length(bare), F.lower(bare)).otherwise(F.translate(bare, UPPER, LOWER))


def keep_bitmaps(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False,
                 crowded: int = 1000) -> DataFrame:
    """(id, version, keep) of every document that loses lines.

    Bit i % 64 of ``keep[i div 64]`` is set if line i stays; lines beyond the
    array all stay. A line goes if its key has at least ``min_chars``
    characters and stands in ``min_docs`` documents or more; with
    ``keep_first`` its first occurrence, by doc_id and position, stays.

    ``version`` is a hash of the text: rows that repeat doc_id and text are one
    document. Keys are compared by 64-bit hashes. The ``crowded`` most frequent
    keys are counted with partial sums instead of by sorting, so that a line of
    a third of all documents does not fill one task.
    """
    key = F.transform(lines_of("text"), lambda line: F.when(F.char_length(line_key(line)) >= min_chars,
                                                            F.xxhash64(line_key(line))))
    hashed = cut_lineage(docs.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("version"), key.alias("keys")))
    lines = hashed.select("id", "version", F.posexplode("keys").alias("at", "key")).where("key is not null")
    top = (lines.agg(F.expr(f"approx_top_k(key, {crowded}, {16 * crowded})").alias("top"))
           .select(F.explode("top.item").alias("key")))
    top = F.broadcast(cut_lineage(top))

    of_top = lines.join(top, "key")
    counted = (of_top.groupBy("key", "id", "version").agg(F.min("at").alias("at"))
               .groupBy("key").agg(F.count("*").alias("n_docs"), F.min(F.struct(*PLACE)).alias("first")))
    dropped = of_top.join(F.broadcast(counted.where(F.col("n_docs") >= min_docs)), "key")
    dropped = dropped.where(~F.struct(*PLACE).eqNullSafe(F.col("first"))) if keep_first else dropped

    # One range of keys a task, each key's lines in order of document and position.
    others = lines.join(top, "key", "left_anti").repartitionByRange("key").sortWithinPartitions("key", *PLACE)
    stream = Window.partitionBy("key").orderBy(*PLACE)
    before = F.lag(F.struct("id", "version")).over(stream)
    seen = others.withColumns({"first": F.row_number().over(stream) == 1,
                               "new": F.when(before.eqNullSafe(F.struct("id", "version")), 0).otherwise(1)})
    rare = seen.withColumn("n_docs", F.sum("new").over(Window.partitionBy("key"))).where(F.col("n_docs") >= min_docs)
    rare = rare.where("not first") if keep_first else rare

    words = (dropped.select(*PLACE).union(rare.select(*PLACE))
             .groupBy("id", "version", F.shiftright("at", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, at % 64))").alias("bits"))
             .groupBy("id", "version").agg(F.array_sort(F.collect_list(F.struct("word", "bits"))).alias("words")))
    # Words without a dropped line are missing so far; -1 keeps all of their lines.
    return words.select("id", "version", F.expr("""
        flatten(transform(words, (w, i) -> concat(
            array_repeat(-1L, w.word - if(i = 0, 0, words[greatest(i, 1) - 1].word + 1)), array(~w.bits))))""").alias("keep"))


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, keep_first: bool = False) -> DataFrame:
    """Whole texts without the lines that :func:`keep_bitmaps` drops.

    Returns all columns of ``docs``, with ``text`` replaced by the other lines,
    unchanged and in order, and the columns ``n_lines`` (before dropping) and
    ``n_dropped``, which take the place of columns of these names. A null text
    stays null and counts as one empty line, as does an empty one. A text
    whose lines all go becomes empty. Null doc_ids compare as equal.
    """
    bitmaps = keep_bitmaps(docs, min_docs, min_chars, keep_first).withColumnsRenamed({"id": "__id", "version": "__version"})
    joined = docs.join(bitmaps.withColumnRenamed("keep", "__keep"),
                       docs["doc_id"].eqNullSafe(F.col("__id")) & (F.xxhash64(docs["text"]) == F.col("__version")), "left")
    kept = F.filter(lines_of("text"), lambda line, i: (F.shiftright(i, 6) >= F.size("__keep")) | (
        F.getbit(F.get("__keep", F.shiftright(i, 6)), i % 64) == 1))
    done = joined.withColumn("__kept", F.when(F.col("__keep").isNotNull(), kept))
    n_lines = F.size(lines_of("text")).cast("long")
    text = F.when(F.col("__kept").isNull(), F.col("text")).otherwise(F.array_join("__kept", "\n"))
    return done.select(*[text.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns
                         if c not in ("n_lines", "n_dropped")], n_lines.alias("n_lines"),
                       F.coalesce(n_lines - F.size("__kept"), F.lit(0)).cast("long").alias("n_dropped"))
