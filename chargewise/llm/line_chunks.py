"""Passages of several lines that the corpus repeats, removed but for their first occurrence.

Texts are cut into chunks of lines where a rolling hash over line hashes says so.
Boundaries depend on the lines around them alone, so a repeated passage has the same
chunks wherever it stands, and chunks found more than once are its bulk.  The ends of a
passage, and passages shorter than a chunk, are found by pairs of neighbouring lines, which
grow together over equal neighbours.  Everything found is compared byte by byte with
its first occurrence before it goes.  Everything runs in DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chargewise.llm.tables import saved

# One of so many places between lines is a boundary, on average.
CHUNK_LINES = 4


def _with(value: Column, f: Callable[[Column], Column]) -> Column:
    """f(value), with value computed once for each row however often f reads it."""
    return F.element_at(F.transform(F.array(value), f), 1)


def _lines(text: Column) -> Column:
    return F.split(text, "\n", -1)


def line_runs(text: Column, length: int) -> Column:
    """Chunks of more than `length` lines, and each `length` neighbouring lines as seeds.

    Of each run: number of the first line, number of lines, hash, and whether a line is not blank.
    """
    def run(lines: Column, hashes: Column, no: Column, size: Column, h: Column | None = None) -> Column:
        return F.struct(no.cast("int").alias("no"), size.cast("int").alias("size"), (F.xxhash64(size, F.slice(hashes, no + 1, size)) if h is None else h).alias("h"),
                        F.exists(F.slice(lines, no + 1, size), lambda x: F.trim(x) != "").alias("worded"))

    def runs(doc: Column) -> Column:
        lines, hashes, rolling = doc["lines"], doc["hashes"], doc["rolling"]
        # A boundary follows from the rolling hash of the lines right before it.
        cuts = F.filter(F.transform(rolling, lambda h, i: F.when(F.pmod(h, F.lit(CHUNK_LINES)) == 0, i + length)),
                        lambda i: i.isNotNull() & (i < F.size(lines)))
        chunks = _with(F.concat(F.array(F.lit(0)), cuts, F.array(F.size(lines))), lambda at: F.filter(F.transform(
            F.slice(at, 1, F.size(at) - 1), lambda no, k: F.struct(no.alias("no"), (F.get(at, k + 1) - no).alias("size"))), lambda c: c["size"] > length))
        return F.concat(F.transform(chunks, lambda c: run(lines, hashes, c["no"], c["size"])),
                        F.transform(rolling, lambda h, i: run(lines, hashes, i, F.lit(length), h)))

    def rolled(doc: Column) -> Column:
        starts = F.when(F.size(doc["lines"]) >= length, F.sequence(F.lit(1), F.size(doc["lines"]) - length + 1)).otherwise(F.array().cast("array<int>"))
        return F.struct(doc["lines"].alias("lines"), doc["hashes"].alias("hashes"),
                        F.transform(starts, lambda i: F.xxhash64(F.slice(doc["hashes"], i, length))).alias("rolling"))

    hashed = _with(_lines(text), lambda lines: F.struct(lines.alias("lines"), F.transform(lines, lambda x: F.xxhash64(x)).alias("hashes")))
    return _with(_with(hashed, rolled), runs)


def without_repeated_chunks(docs: DataFrame, least_lines: int = 2) -> DataFrame:
    """docs with the repeated passages taken out of `text`, and `removed_lines`, how many lines went.

    docs needs doc_id and text; other columns stay, whatever their names, but for one called removed_lines.
    Passages of `least_lines` lines or more, not all blank, stay where they come first by doc_id, and go
    elsewhere, in the same text too unless they overlap the first ones.  So every line stays at its first
    place in the corpus, and a line repeated between other neighbours stays everywhere.
    Rows with equal id and text count as one document and keep the same.  Null and
    empty texts stay as they are; a text of repeated passages alone becomes empty.
    """
    kept = [c for c in docs.columns if c != "removed_lines"]
    # Other columns travel in one of their own, so that no name clashes.
    keyed = docs.select(F.struct("doc_id", F.xxhash64("text").alias("hash")).alias("key"), "text", F.struct(*[c for c in kept if c != "text"]).alias("rest"))

    places = keyed.select("key", F.inline(line_runs(F.col("text"), least_lines))).filter("worded").select(
        "h", "size", F.struct("key.doc_id", "key.hash", "no").alias("place"))
    repeated = places.groupBy("h").agg(F.min("place").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    ahead = F.col("place.no") - F.col("first.no")
    overlaps = (F.col("place.doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("place.hash") == F.col("first.hash"))
                & (ahead > 0) & (ahead < F.col("size")))
    found = saved(places.join(repeated, "h").filter(~overlaps).select(
        F.struct("place.doc_id", "place.hash").alias("key"), F.struct("place.no", "size", "h", (F.col("place") == F.col("first")).alias("first")).alias("mark")), "repeated-lines")
    # Seeds within a repeated chunk have nothing to add.
    covered = found.filter(f"mark.size > {least_lines} and not mark.first").select(
        F.col("key").alias("of"), F.explode(F.sequence(F.col("mark.no"), F.col("mark.no") + F.col("mark.size") - least_lines)).alias("no"))
    within = F.col("key").eqNullSafe(F.col("of")) & (F.col("mark.no") == F.col("no")) & (F.col("mark.size") == least_lines) & ~F.col("mark.first")
    marks = found.join(covered, within, "left_anti").groupBy("key").agg(F.collect_set("mark").alias("marks"))

    # Only here do texts travel, once: marked texts give the first passages and those to compare, and lose what is equal.
    marked = keyed.join(marks, "key", "left")
    passages = _with(F.struct(_lines(F.col("text")).alias("lines"), "marks"), lambda doc: F.transform(
        doc["marks"], lambda m: F.struct(m["no"].alias("no"), m["size"].alias("size"), m["h"].alias("h"), m["first"].alias("first"), F.array_join(
            F.slice(doc["lines"], m["no"] + 1, m["size"]), "\n").alias("passage"))))
    texts = marked.filter("marks is not null").select("key", F.inline(passages))
    firsts = texts.filter("first").select("h", F.col("passage").alias("original")).dropDuplicates(["h"])
    gone = texts.filter("not first").join(firsts, "h").filter("passage = original").select(
        "key", F.explode(F.sequence("no", F.col("no") + F.col("size") - 1)).alias("line")).groupBy("key").agg(F.collect_set("line").alias("gone"))
    left = _with(F.struct(_lines(F.col("text")).alias("lines"), "gone"), lambda doc: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(doc["lines"]) - 1), doc["gone"]), lambda i: F.get(doc["lines"], i)), "\n"))
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(left)
    lost = F.when(F.col("gone").isNull(), 0).otherwise(F.size("gone"))
    return marked.drop("marks").join(gone, "key", "left").select(
        *[text.alias(c) if c == "text" else F.col("rest").getField(c).alias(c) for c in kept], lost.cast("long").alias("removed_lines"))
