"""Quality rules: repetition and length limits, and divergence from the language's usual texts.

A document's histogram of character classes and of common words is compared
with the histogram of all documents in its language by Jensen-Shannon distance.
Everything is Spark SQL expressions over whole texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import WORD, computed_once, read_table, words

#: Very common words of each language, whose shares make the word histogram.
COMMON_WORDS = {
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist"],
    "en": ["the", "of", "and", "to", "in", "a", "is", "that", "for", "it"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "se", "del"],
    "fr": ["de", "la", "le", "et", "les", "des", "en", "un", "du", "une"],
}
#: Character classes counted beside white space; what is left over is one more class.
SYMBOLS = r"[#*$%&|<>]+"
CLASSES = [SYMBOLS, r"\p{Lu}+", r"\p{Nd}+", r"[\p{P}&&[^#*%&]]+"]
WINDOW = 8


def _removed(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _bound(value: Column, body) -> Column:
    """``body`` applied to ``value``, which is then computed once for all its uses."""
    return F.transform(F.array(value), body)[0]


def repeated_words(hashes: Column, window: int = WINDOW) -> Column:
    """How many words lie in windows of ``window`` words that stand twice or more in the text.

    Windows are compared by a 64-bit hash of their words' hashes.
    """
    def covered(found: Column) -> Column:
        def count(ordered: Column) -> Column:
            def twin(i: Column) -> Column:
                own = F.get(ordered, i)["h"]
                same = (own == F.get(ordered, i - 1)["h"], own == F.get(ordered, i + 1)["h"])
                return F.coalesce(same[0], F.lit(False)) | F.coalesce(same[1], F.lit(False))

            places = F.transform(F.filter(F.sequence(F.lit(0), F.size(ordered) - 1), twin),
                                 lambda i: F.get(ordered, i)["at"])
            start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("end"))
            return F.aggregate(F.sort_array(places), start, lambda a, p: F.struct(
                (a["total"] + p + window - F.greatest(p, a["end"])).alias("total"), (p + window).alias("end")))["total"]

        ordered = F.sort_array(F.transform(found, lambda h, i: F.struct(h.alias("h"), i.alias("at"))))
        return F.when(F.size(F.array_distinct(found)) == F.size(found), 0).otherwise(_bound(ordered, count))

    windows = F.transform(F.sequence(F.lit(0), F.size(hashes) - window),
                          lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(window)]))
    return F.when(F.size(hashes) <= window, 0).otherwise(_bound(windows, covered)).cast("long")


def _with_words(docs: DataFrame, carry: list[str]) -> DataFrame:
    """Rows (doc, text, lang, hashes, word_chars, rest): ``doc`` holds the carried columns whatever their names.

    ``rest`` is the text without plain lower-case letters and spaces, which the
    counted character classes do not hold; it is a tenth as long.
    """
    kept = F.struct(*[F.col(f"`{c}`") for c in carry]).alias("doc")
    text = F.coalesce("text", F.lit("")).alias("text")
    lang = F.coalesce("lang", F.lit("")).alias("lang")
    split = computed_once(docs, [kept, text, lang], found=words(F.col("text")))
    return computed_once(split, [F.col("doc"), F.col("text"), F.col("lang")],
                         hashes=F.transform("found", lambda w: F.xxhash64(w)),
                         word_chars=F.length(F.array_join("found", "")),
                         rest=F.regexp_replace("text", "[a-z ]+", ""))


def _histograms(rows: DataFrame) -> dict[str, Column]:
    """Counts per character class, and per common word of the language plus all other words."""
    space = F.length("text") - F.col("word_chars")
    chars = F.array(*[c.cast("double") for c in [space, *[_removed(F.col("rest"), c) for c in CLASSES]]])
    listed = F.lit(None).cast("array<bigint>")
    for lang, common in COMMON_WORDS.items():
        listed = F.when(F.col("lang") == lang, F.array(*[F.xxhash64(F.lit(w)) for w in common])).otherwise(listed)

    def shares(common: Column) -> Column:
        return _bound(F.filter("hashes", lambda h: F.array_contains(common, h)), lambda found: F.transform(
            common, lambda w: (F.size(found) - F.size(F.array_remove(found, w))).cast("double")))

    return {"char_counts": chars, "n_chars": F.length("text").cast("double"),
            "word_counts": F.coalesce(_bound(listed, shares), F.array().cast("array<double>"))}


def language_references(docs: DataFrame) -> DataFrame:
    """Per language the summed histograms of all its documents: (lang, ref_chars, ref_words)."""
    rows = _with_words(docs, [])
    counted = computed_once(rows, [F.col("lang"), F.size("hashes").cast("double").alias("n_words")], **_histograms(rows))
    n_chars, n_words = len(CLASSES) + 1, max(map(len, COMMON_WORDS.values()))
    sums = counted.groupBy("lang").agg(
        F.array(*[F.sum(F.get("char_counts", F.lit(i))) for i in range(n_chars)]).alias("c"), F.sum("n_chars").alias("nc"),
        F.array(*[F.sum(F.get("word_counts", F.lit(i))) for i in range(n_words)]).alias("w"), F.sum("n_words").alias("nw"))
    return sums.select("lang", _shares(F.col("c"), F.col("nc")).alias("ref_chars"),
                       _shares(F.filter("w", lambda x: x.isNotNull()), F.col("nw")).alias("ref_words"))


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of the total, with the rest as one more share."""
    parts = F.transform(counts, lambda c: c / F.greatest(total, F.lit(1.0)))
    rest = F.aggregate(parts, F.lit(1.0), lambda a, x: a - x)
    return F.concat(parts, F.array(F.greatest(rest, F.lit(0.0))))


def js_distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of shares, from 0 (equal) to 1 (disjoint)."""
    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(0.0)

    total = F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, x: a + x)
    return F.sqrt(F.greatest(total / 2, F.lit(0.0)))


def assess(docs: DataFrame, carry: list[str], references: DataFrame | None = None, min_words: int = 20,
           max_repeated: int = 30, max_char_distance: float = 0.21, max_word_distance: float = 0.25,
           max_short_distance: float = 0.37, min_histogram_words: int = 100) -> DataFrame:
    """Measure and judge each document: (doc, measures, base_failed, char_distance, word_distance, kept).

    A document fails the base rules with under ``min_words`` words or with over
    ``max_repeated`` percent of them in repeated windows.  It fails the method if
    its character classes or its common words lie further from its language's
    reference than allowed.  Histograms of under ``min_histogram_words`` words
    scatter by chance: there only the characters count, up to ``max_short_distance``.  Null and
    empty texts have no words and fail; a null language is a language of its own,
    and a language without listed words is judged by characters alone.
    """
    rows = _with_words(docs, carry)
    lines = F.filter(F.split("text", "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    measured = computed_once(
        rows, [F.col("doc"), F.col("lang"), F.size("hashes").cast("long").alias("n_words"),
               F.col("word_chars").cast("long").alias("word_chars")],
        n_symbols=_removed(F.col("rest"), SYMBOLS).cast("long"),
        n_dup_lines=_bound(lines, lambda x: (F.size(x) - F.size(F.array_distinct(x))).cast("long")),
        n_repeat_words=repeated_words(F.col("hashes")), **_histograms(rows))
    compared = measured.join(language_references(docs) if references is None else references, "lang", "left")
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    judged = compared.select(
        "doc", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        js_distance(_shares(F.col("char_counts"), F.col("n_chars")), F.col("ref_chars")).alias("char_distance"),
        js_distance(_shares(F.col("word_counts"), F.col("n_words").cast("double")), F.col("ref_words")).alias("word_distance"))
    near = F.when(F.col("n_words") < min_histogram_words, F.col("char_distance") <= max_short_distance).otherwise(
        (F.col("char_distance") <= max_char_distance) & (F.col("word_distance") <= max_word_distance))
    return judged.withColumn("kept", ~F.col("base_failed") & near)


def keep_good(docs: DataFrame, **limits) -> DataFrame:
    """The documents that pass all rules, with their own columns."""
    return assess(docs, docs.columns, **limits).where("kept").select("doc.*")


def quality_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Measures and verdict of every document."""
    return assess(read_table(spark, folder, "documents"), ["doc_id"]).select("doc.doc_id", "*").drop("doc")
