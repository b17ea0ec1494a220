"""Delete passages that stand earlier in the corpus, wherever they begin and end.

A passage is a run of at least ``min_words`` words.  White space, line ends included, does
not count when words are compared.  Every window of ``min_words`` words has a mark, the
smallest hash of a few word n-grams in it (winnowing): equal windows have equal marks, and
neighbouring windows mostly share one.  Only n-grams that begin at an anchor are hashed; the
hashes of a word and the next decide whether it is one.  The few windows without an anchor
have a mark in common.  Windows in a row with the same mark are a segment.

* Marks that occur once rule their segments out; these are most of the corpus.
* A segment whose words an earlier one has is repeated as a whole.
* Only where different segments share a mark, their windows are compared one by one.  This
  finds the exact word at which a repeated passage begins and ends.

Only built-in functions are used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bayline.functions.numbering import global_position
from bayline.llm.ngram_join import flag_ids, rows_with_ids
from bayline.llm.text import SPACE_CLASS, WORD, let, text_identity, whole_text, words_of
from bayline.session import write_and_read

MIN_WORDS = 50
GRAM_WORDS = 8
ANCHOR_EVERY = 8          # one word in about so many is an anchor
ANCHORS = 3               # anchors of a window that are compared for its mark
CODE_BYTES = 16
LOWEST = -(1 << 63)
PLACES = 1 << 31          # more than a text has words
DOC = ["__id", "__first", "__second"]


def over_neighbours(rows: DataFrame, column: str, width: int, combine: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace every element of an array by it and the next ``width - 1`` combined, in log(width) passes."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        rows = rows.withColumn(column, F.zip_with(column, F.slice(column, step + 1, F.size(column)), combine))
        reach += step
    return rows


def hashed_words(docs: DataFrame, *others: str) -> DataFrame:
    """Hashes of a text's words: ``words`` as numbers, ``code`` as ``CODE_BYTES`` hexadecimal digits each."""
    # Negative numbers always have all their digits.
    words = F.transform(words_of(F.col("__text")), lambda word: F.xxhash64(word).bitwiseOR(F.lit(LOWEST)))
    code = F.array_join(F.transform("words", lambda word: F.hex(word)), "").cast("binary")
    return docs.select(*DOC, *others, words.alias("words")).withColumn("code", code)


def run_hash(code: Column, start: Column, length: Column) -> Column:
    """Hash of ``length`` words from ``start`` on.  Cutting bytes is much faster than cutting arrays."""
    return F.xxhash64(F.substring(code, start * CODE_BYTES + 1, length * CODE_BYTES))


def segments_of(docs: DataFrame, min_words: int) -> DataFrame:
    """Windows in a row with the same mark.

    Columns: the document's keys, ``start`` and ``last`` (first words of the first and the last
    window, from 0), ``mark`` and ``run`` (hash of all words of the segment).
    """
    gram = min(GRAM_WORDS, min_words)
    reach = min_words - gram  # from a window's first word to its last n-gram
    rows = hashed_words(docs)

    def anchor(word: Column, i: Column) -> Column:
        """The word's place if it and the next, which an n-gram of two words or more holds, make an anchor."""
        following = F.get("words", i + 1) if gram > 1 else F.lit(LOWEST)
        return F.when(word.bitwiseXOR(following) < -(LOWEST // ANCHOR_EVERY), i)

    rows = rows.select(*DOC, "code", (F.size("words") - (min_words - 1)).alias("windows"),
                       F.array_compact(F.transform("words", anchor)).alias("anchors"))
    rows = rows.withColumn("grams", let(F.col("code"), lambda code: F.transform(
        "anchors", lambda i: run_hash(code, i, F.lit(gram)))))
    rows = over_neighbours(rows.withColumn("least", F.col("grams")), "least", ANCHORS, lambda a, b: F.least(a, b))

    def marked(lowest: Column, k: Column) -> Column:
        """The windows from behind anchor ``k - 1`` to anchor ``k``, by how many anchors they hold."""
        first = F.coalesce(F.get("anchors", k - 1) + 1, F.lit(0))
        one, all_ = (F.greatest(first, F.coalesce(F.get("anchors", k + n) - reach, "windows")) for n in (0, ANCHORS - 1))
        end = F.coalesce(F.get("anchors", k) + 1, "windows")
        return F.array(*[F.struct(start.alias("start"), F.least(stop, end, "windows").alias("end"), mark.alias("mark"))
                         for start, stop, mark in ((first, one, F.lit(0).cast("long")), (one, all_, F.get("grams", k)),
                                                   (all_, end, lowest))])

    # One element more stands for the windows behind the last anchor.
    parts = F.flatten(F.transform(F.concat("least", F.array(F.lit(0).cast("long"))), marked))
    rows = rows.select(*DOC, "code", "windows", F.filter(parts, lambda part: part["start"] < part["end"]).alias("parts"))
    rows = rows.withColumn("parts", F.filter("parts", lambda part, i: (i == 0) | (
        part["mark"] != F.get("parts", i - 1)["mark"])))

    def segment(code: Column, part: Column, i: Column) -> Column:
        end = F.coalesce(F.get("parts", i + 1)["start"], "windows")
        return F.struct(part["start"].alias("start"), (end - 1).alias("last"), part["mark"].alias("mark"),
                        run_hash(code, part["start"], end - part["start"] + (min_words - 1)).alias("run"))

    segments = let(F.col("code"), lambda code: F.transform("parts", lambda part, i: segment(code, part, i)))
    return rows.select(*DOC, F.explode(segments).alias("s")).select(*DOC, "s.*")


def common_marks(segments: DataFrame, min_words: int) -> DataFrame:
    """Marks of several segments, or of one so long that it can repeat itself."""
    places = F.when(F.col("last") - F.col("start") >= min_words, 2).otherwise(1)
    return segments.groupBy("mark").agg(F.sum(places).alias("n")).where("n > 1").select("mark")


def with_repeats(places: DataFrame, keys: list[str], min_words: int) -> DataFrame:
    """Add ``repeated``: whether the first place with the same ``keys`` lies wholly before this one."""
    first = places.groupBy(*keys).agg(F.min(F.struct(*DOC, "start", "last")).alias("origin"))
    here, there = F.struct(*DOC), F.struct(*[F.col(f"origin.{key}") for key in DOC])
    apart = ~here.eqNullSafe(there) | (F.col("start") >= F.col("origin.last") + min_words)
    return places.join(first, keys).withColumn("repeated", apart).drop("origin")


def repeated_windows(docs: DataFrame, spans: DataFrame, min_words: int) -> DataFrame:
    """Stretches of repeated windows among those that start in the ``spans`` of their documents.

    Documents are numbered in their order, so that a window's place is one number and the first
    place of equal windows is found without sorting.
    """
    # The key stands for an id that may be null, so that one shuffle serves both steps.
    key, keys = F.xxhash64(*DOC).alias("id"), ["id", "__first", "__second"]
    spans = write_and_read(global_position(spans, DOC, "doc"), "spans")
    some = rows_with_ids(docs.select(key, "*"), spans.select(key)).dropDuplicates(keys)
    rows = hashed_words(some.join(spans.select(key, "__first", "__second", "doc", "spans"), keys), "doc", "spans")
    starts = F.flatten(F.transform("spans", lambda s: F.sequence(s["start"], s["last"])))
    windows = let(F.col("code"), lambda code: F.transform(starts, lambda i: F.struct(
        (F.col("doc") * PLACES + i).alias("place"), run_hash(code, i, F.lit(min_words)).alias("run"))))
    windows = write_and_read(rows.select(F.explode(windows).alias("w")).select("w.*"), "windows")
    first = windows.groupBy("run").agg(F.min("place").alias("origin"), F.max("place").alias("latest"))
    # Places in different documents are further apart than any text is long.
    first = first.where(F.col("latest") >= F.col("origin") + min_words).drop("latest")
    later = windows.join(first, "run").where(F.col("place") >= F.col("origin") + min_words)
    start = (F.col("place") % PLACES).cast("int")
    found = stretches(later.select(F.floor(F.col("place") / PLACES).alias("doc"), start.alias("start"),
                                   (start + (min_words - 1)).alias("end")), ["doc"])
    return found.join(spans.select(*DOC, "doc"), "doc").select(*DOC, "start", "end")


def stretches(places: DataFrame, doc: list[str]) -> DataFrame:
    """Overlapping and adjoining places of a document as one stretch."""
    earlier = Window.partitionBy(*doc).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    upto = Window.partitionBy(*doc).orderBy("start", "end").rowsBetween(Window.unboundedPreceding, 0)
    gap = F.col("start") > F.coalesce(F.max("end").over(earlier), F.lit(-2)) + 1
    return (places.withColumn("gap", gap).withColumn("stretch", F.sum(F.col("gap").cast("int")).over(upto))
            .groupBy(*doc, "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("stretch"))


def repeated_stretches(docs: DataFrame, min_words: int) -> DataFrame:
    """Stretches of words to delete: document keys, ``start`` and ``end``, not overlapping."""
    segments = write_and_read(segments_of(docs, min_words), "segments")
    # Rows that agree in id and text are one document.
    shared = segments.join(common_marks(segments, min_words), "mark", "left_semi").dropDuplicates([*DOC, "start"])
    shared = write_and_read(with_repeats(shared, ["mark", "run"], min_words), "shared-segments")
    unsettled = shared.where("NOT repeated")
    spans = (unsettled.join(common_marks(unsettled, min_words), "mark", "left_semi").groupBy(*DOC)
             .agg(F.collect_list(F.struct("start", "last")).alias("spans")))
    whole = shared.where("repeated").select(*DOC, "start", (F.col("last") + (min_words - 1)).alias("end"))
    return stretches(whole.unionByName(repeated_windows(docs, spans, min_words)), DOC)


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id",
                        text_col: str = "text") -> DataFrame:
    """Take out every passage of ``min_words`` words or more that occurred before.

    Documents are in order of id (null first), then of a hash of their text; within a
    document words are in order.  The text loses the repeated words with the white space
    after them, but no line break between what stays; it stays as it was where nothing
    repeats (null stays null).  ``removed`` lists the deleted stretches as (start, end) word
    numbers from 0.  A document whose every word is repeated keeps an empty text.  Rows that
    agree in id and text are treated alike.
    """
    first, second = text_identity(whole_text(text_col))
    docs = docs.drop("removed").withColumns({"__first": first, "__second": second})
    slim = docs.select(F.col(id_col).alias("__id"), "__first", "__second", whole_text(text_col).alias("__text"))
    removed = (repeated_stretches(slim, min_words).groupBy(*DOC)
               .agg(F.array_sort(F.collect_list(F.struct("start", "end"))).alias("removed"))
               .select(F.col("__id").alias("__of"), F.col("__first").alias("__of_first"),
                       F.col("__second").alias("__of_second"), "removed"))
    removed = write_and_read(removed, "repeated-stretches")
    # Only texts that may lose something are shuffled.
    flagged = flag_ids(docs.withColumn("__key", F.xxhash64(id_col, "__first", "__second")),
                       removed.select(F.xxhash64("__of", "__of_first", "__of_second").alias("id")), "__some", "__key")
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    others = flagged.where("NOT __some").withColumn("removed", nothing).drop("__first", "__second", "__key", "__some")
    joined = flagged.where("__some").drop("__key", "__some").join(
        removed, F.col(id_col).eqNullSafe(F.col("__of")) & (F.col("__first") == F.col("__of_first"))
        & (F.col("__second") == F.col("__of_second")), "left")
    # Every word with the white space after it, the first one also with that before it.
    words = F.regexp_extract_all(text_col, F.lit(f"(?:^{SPACE_CLASS}+)?{WORD}{SPACE_CLASS}*"), F.lit(0))
    joined = joined.withColumn("__words", F.when(F.col("removed").isNotNull(), words))
    # What stays lies between one deleted stretch and the next.
    ends = F.concat(F.array(F.lit(-1)), F.transform("removed", lambda r: r["end"]))
    starts = F.concat(F.transform("removed", lambda r: r["start"]), F.array(F.size("__words")))
    befores = F.concat(F.array(F.lit(0)), F.transform("removed", lambda r: r["start"]))

    def kept(gap: Column) -> Column:
        lost_break = (F.get("__words", gap["after"]).contains("\n")
                      & ~F.get("__words", gap["before"] - 1).contains("\n"))
        return F.concat(F.when(lost_break, "\n").otherwise(""), F.array_join(
            F.slice("__words", gap["after"] + 2, gap["upto"] - gap["after"] - 1), ""))

    text = F.array_join(F.transform(F.arrays_zip(
        ends.alias("after"), starts.alias("upto"), befores.alias("before")), kept), "")
    at_end = F.element_at("removed", -1)["end"] == F.size("__words") - 1
    text = F.when(at_end, F.regexp_replace(text, f"{SPACE_CLASS}+$", "")).otherwise(text)
    changed = (joined.withColumn(text_col, F.when(F.col("removed").isNull(), F.col(text_col)).otherwise(text))
               .withColumn("removed", F.coalesce("removed", nothing))
               .drop("__first", "__second", "__of", "__of_first", "__of_second", "__words"))
    return changed.unionByName(others)
