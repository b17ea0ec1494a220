"""Rules that drop unusable texts: too short, repeating themselves, or unlike their language.

The last rule compares two histograms of a document with those of its language: the
classes of its characters, and how often it uses the language's most common words.  The
measure is the Jensen-Shannon distance (0: equal, 1: nothing in common).  A document too
short for a histogram to mean anything passes that comparison.

Only built-in functions are used, and every document is judged where it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bayline.llm.text import let, whole_text, words_of
from bayline.session import write_and_read

REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30

# Frequent short words by language code; other languages are compared with the joint list.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "sich", "des", "auf", "für", "ist", "im"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "as", "was", "with", "be", "by"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del", "las", "un", "por", "con", "no"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une", "que", "est", "pour", "qui", "dans"],
}
MIN_CHARS_TO_COMPARE = 200
MIN_WORDS_TO_COMPARE = 100
MAX_CHARACTER_DISTANCE = 0.25
MAX_WORD_DISTANCE = 0.28


def repeated_words(hashes: Column) -> Column:
    """How many words stand in a window of 8 words that the text has twice or more.

    ``hashes`` holds a hash of every word, in order.
    """
    window = REPEAT_WINDOW

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, k: F.least(
            F.lit(window), F.coalesce(F.get(starts, k + 1) - at, F.lit(window))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def starts_of_repeats(ordered: Column) -> Column:
        same = F.filter(ordered, lambda w, k: F.coalesce(w["h"] == F.get(ordered, k - 1)["h"], F.lit(False))
                        | F.coalesce(w["h"] == F.get(ordered, k + 1)["h"], F.lit(False)))
        return F.array_sort(F.transform(same, lambda w: w["i"]))

    def of_windows(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.when(F.size(F.array_distinct(windows)) < F.size(windows), let(
            ordered, lambda o: let(starts_of_repeats(o), covered))).otherwise(0)

    def pair_up(hashes: Column, apart: int) -> Column:
        """Hash each element with the one ``apart`` places on; the last ones have none."""
        later = F.slice(hashes, apart + 1, F.greatest(F.size(hashes) - apart, F.lit(0)))
        earlier = F.slice(hashes, 1, F.greatest(F.size(hashes) - apart, F.lit(0)))
        return F.zip_with(earlier, later, lambda a, b: F.xxhash64(a, b))

    # Pairs, then pairs of pairs, then two of those: hashes of 8 words in three steps.
    return F.when(F.size(hashes) > window, let(
        pair_up(hashes, 1), lambda two: let(pair_up(two, 2), lambda four: let(
            pair_up(four, 4), of_windows)))).otherwise(0).cast("long")


def common_word_counts(words: Column, listed: Column) -> Column:
    """How often each word of ``listed`` stands in ``words``."""
    known = F.filter(words, lambda w: w.isin(sorted({w for listed in COMMON_WORDS.values() for w in listed})))
    # Counting in one string of |word||word| beats comparing element by element.
    return let(F.concat(F.lit("|"), F.array_join(known, "||"), F.lit("|")), lambda text: F.transform(
        listed, lambda w: (F.length(text) - F.length(F.replace(text, F.concat(F.lit("|"), w, F.lit("|")), F.lit(""))))
        / (F.length(w) + 2)))


def measure(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Add the counts that the rules use; ``characters`` and ``common`` are the histograms.

    ``characters`` counts lower-case letters, white space, upper-case letters, common
    punctuation and all other characters; ``common`` the common words of the language.
    """
    text = whole_text(text_col)
    # What is left after the bulk of a text is taken out is short, so the other classes are cheap.
    docs = docs.withColumn("__words", words_of(text)).withColumn(
        "__rest", F.regexp_replace(text, r"[\p{Ll}\x20\x09-\x0D]++", ""))
    docs = docs.withColumns({"__n": F.length(text), "__in_words": F.length(F.array_join("__words", "")),
                             "__no_upper": F.regexp_replace("__rest", r"\p{Lu}++", "")})
    docs = docs.withColumn("__others", F.length(F.regexp_replace("__no_upper", r"""[.,;:'"()?-]++""", "")))
    spaces = F.col("__n") - F.col("__in_words")
    classes = [F.col("__n") - F.length("__rest") - spaces, spaces, F.length("__rest") - F.length("__no_upper"),
               F.length("__no_upper") - F.col("__others"), F.col("__others")]
    by_language = F.create_map(*[F.lit(x) for pair in COMMON_WORDS.items() for x in pair])
    everyone = F.lit(sorted({w for words in COMMON_WORDS.values() for w in words}))
    listed = F.coalesce(F.try_element_at(by_language, F.col(lang_col)), everyone)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return docs.withColumns({
        "n_words": F.size("__words").cast("long"),
        "word_chars": F.col("__in_words").cast("long"),
        "n_symbols": F.regexp_count("__no_upper", F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": let(F.transform("__words", lambda w: F.xxhash64(w)), repeated_words),
        "characters": F.array(*[c.cast("double") for c in classes]),
        "common": common_word_counts(F.col("__words"), listed),
    }).drop("__rest", "__no_upper", "__n", "__in_words", "__words", "__others")


def _sum(counts: Column) -> Column:
    return F.aggregate(counts, F.lit(0.0), lambda total, x: total + x)


def shares(counts: Column) -> Column:
    """Counts as shares of their sum; all zero when nothing was counted."""
    return let(F.greatest(_sum(counts), F.lit(1.0)), lambda total: F.transform(counts, lambda c: c / total))


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, in bits."""
    def half(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b)) / 2).otherwise(0.0)
    return F.sqrt(F.greatest(_sum(F.zip_with(p, q, lambda a, b: half(a, b) + half(b, a))), F.lit(0.0)))


def language_references(measured: DataFrame, lang_col: str = "lang") -> DataFrame:
    """The histograms of each language over all its documents: one short row per language."""
    bins = measured.select(F.col(lang_col).alias("__lang"),
                           F.posexplode(F.concat("characters", "words")).alias("bin", "n"))
    sums = bins.groupBy("__lang", "bin").agg(F.sum("n").alias("n"))
    ordered = F.transform(F.array_sort(F.collect_list(F.struct("bin", "n"))), lambda b: b["n"])
    return sums.groupBy("__lang").agg(ordered.alias("bins")).select(
        "__lang", shares(F.slice("bins", 1, 5)).alias("__ref_characters"),
        shares(F.slice("bins", 6, F.size("bins"))).alias("__ref_words"))


def judge_documents(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """One row per input row: its columns but the text, the counts, and the verdict.

    ``base_failed``: fewer than 20 words, or more than 30% of the words stand in 8-word
    windows that the text has twice or more.  ``character_distance`` and ``word_distance``
    compare the document with the reference of its language, made of all documents of that
    language; documents without a language form one of their own.  They are null where the
    text is too short to compare.  ``kept`` is false if ``base_failed`` or if a distance is
    above its limit.  A null text counts as an empty one.  Input columns with the new names
    are replaced.  The counts are written once, as the references and the verdicts read them.
    """
    counted = measure(docs, text_col, lang_col)
    others = F.col("n_words") - _sum(F.col("common"))
    counted = counted.withColumn("words", F.concat("common", F.array(others))).drop(text_col, "common")
    counted = write_and_read(counted, "quality-counts")
    long_enough = F.col("n_words") >= MIN_WORDS_TO_COMPARE
    limits = {"character_distance": MAX_CHARACTER_DISTANCE, "word_distance": MAX_WORD_DISTANCE}
    too_far = [F.coalesce(F.col(name) > limit, F.lit(False)) for name, limit in limits.items()]
    return (counted.join(language_references(counted, lang_col), F.col(lang_col).eqNullSafe(F.col("__lang")))
            .withColumns({
                "base_failed": (F.col("n_words") < MIN_WORDS)
                | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
                "character_distance": F.when(_sum(F.col("characters")) >= MIN_CHARS_TO_COMPARE, distance(
                    shares(F.col("characters")), F.col("__ref_characters"))),
                "word_distance": F.when(long_enough, distance(shares(F.col("words")), F.col("__ref_words")))})
            .withColumn("kept", ~(F.col("base_failed") | too_far[0] | too_far[1]))
            .drop("characters", "words", "__lang", "__ref_characters", "__ref_words"))
