"""Quality rules for documents, with Spark expressions only.

Base rules count words, symbols, repeated lines and repeated word windows. On top of them the document's shares of
character classes and of common words are compared with those of its language by the Jensen-Shannon distance: text
that is not written like its language (symbol litter, shouting, tables, word lists) lies far off. A language's common words are those
that most of its documents hold, so any language in the table has its own. The language references are
the median shares over all documents of a language that pass the base rules, which litter in a part of them
does not move. Shares of a short text scatter more, so the bound on its distance is a little wider.

Null texts have no words and fail the base rules. Null languages form a language of their own. Every document that passes the base
rules is compared with its language. Repeated rows are judged alike. Other columns of the input stay,
but for those named as an output column, which are replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import stored

BLANKS = "\t\n\x0b\x0c\r"
SYMBOLS = r"[#*$%&|<>]"
N_COMMON = 8  # common words of each language
OTHER_CLASSES = (r"\p{Lu}", r"\p{N}", r"\p{P}", r"[\p{S}#*%&]")
# Chance moves the distance of a text by about SCATTER / sqrt(words); the given bound holds from FULL_WORDS words on.
SCATTER, FULL_WORDS = 0.5, 100
OUTPUT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "character_distance", "word_distance", "kept")


def bound(value: Column, use) -> Column:
    """use(value), with value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def words_of(text: Column) -> Column:
    """The runs of characters other than the ASCII space and the controls 0x09 to 0x0D."""
    for blank in BLANKS:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def repeated_window_words(words: Column) -> Column:
    """How many words lie in windows of three words that the text holds twice or more."""

    def covered(windows: Column) -> Column:
        ordered = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeats = bound(ordered, lambda o: F.filter(o, lambda x, k: F.coalesce(F.get(o, k - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(o, k + 1)["h"] == x["h"], F.lit(False))))
        places = F.sort_array(F.transform(repeats, lambda x: x["i"]))
        # each window covers its words up to where the next repeated window starts
        return bound(places, lambda p: F.aggregate(F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))), F.lit(0), lambda a, b: a + b))

    def windows(hashes: Column) -> Column:
        whole = F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + 1), F.get(hashes, i + 2)))
        return F.slice(whole, 1, F.greatest(F.size(whole) - 2, F.lit(0)))

    found = bound(F.transform(words, lambda w: F.xxhash64(w)), lambda h: windows(h))
    return bound(found, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w)).otherwise(0)).cast("bigint")


def _shares(counts: Column, total: Column) -> Column:
    """Counts as shares of the total, with the share of all the rest as one more."""
    rest = F.greatest(total - F.aggregate(counts, F.lit(0), lambda a, b: a + b), F.lit(0))
    return F.transform(F.concat(counts, F.array(rest)), lambda c: c / total)


def common_words(df: DataFrame, text: str, lang: Column, min_words: int) -> DataFrame:
    """`__lang` and `__usual`, the N_COMMON words that the most documents of the language hold; ties go to the smaller word.

    Counts all documents of at least `min_words` words, each word once a document."""
    words = df.select(lang.alias("__lang"), words_of(F.col(f"`{text}`").cast("string")).alias("words")).where(F.size("words") >= min_words)
    holding = words.select("__lang", F.explode(F.array_distinct("words")).alias("word")).groupBy("__lang", "word").count()
    place = F.row_number().over(Window.partitionBy("__lang").orderBy(F.desc("count"), "word"))
    return holding.withColumn("place", place).where(F.col("place") <= N_COMMON).groupBy("__lang").agg(F.sort_array(F.collect_list("word")).alias("__usual"))


def jensen_shannon(left: Column, right: Column) -> Column:
    """The Jensen-Shannon distance (base 2, from 0 to 1) of two arrays of shares."""

    def entropy(p: Column) -> Column:
        return F.when(p > 0, -p * F.log2(p)).otherwise(0.0)

    terms = F.zip_with(left, right, lambda a, b: entropy((a + b) / 2) - (entropy(a) + entropy(b)) / 2)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda a, b: a + b), F.lit(0.0)))


def measure_documents(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the base counts, and the shares of character classes (`__classes`) and of the words in the column `__usual` (`__common`)."""
    body = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    df = df.withColumn("__text", body).withColumn("__words", words_of(F.col("__text")))
    # all but small letters and white space: a short remainder, in which the rarer classes are counted
    df = df.withColumn("__rest", F.regexp_replace("__text", r"[\p{Ll}\s]+", ""))
    lines = F.filter(F.split("__text", "\n"), lambda line: F.length(F.btrim(line, F.lit(" " + BLANKS))) > 0)
    words, rest = F.col("__words"), F.col("__rest")
    occurrences = [F.coalesce(F.size(words) - F.size(F.array_remove(words, F.get("__usual", F.lit(i)))), F.lit(0)) for i in range(N_COMMON)]
    df = df.withColumns(
        {
            "n_words": F.size(words).cast("bigint"),
            "word_chars": F.length(F.array_join(words, "")).cast("bigint"),
            "n_symbols": F.regexp_count(rest, F.lit(SYMBOLS)).cast("bigint"),
            "n_dup_lines": bound(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("bigint"),
            "n_repeat_words": repeated_window_words(words),
            "__common": F.array(*occurrences),
            "__classes": F.array(*(F.regexp_count(rest, F.lit(p)) for p in OTHER_CLASSES)),
        }
    )
    df = df.withColumns({"__common": F.when(F.col("n_words") > 0, _shares(F.col("__common"), F.col("n_words"))), "__classes": F.when(F.col("n_words") > 0, _shares(F.col("__classes"), F.col("word_chars")))})
    return df.drop("__text", "__words", "__rest")


def judge_documents(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    *,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    max_distance: float = 0.2,
    keep_text: bool = True,
) -> DataFrame:
    """Add the base counts, base_failed, both distances (null where not measured) and kept to each document.

    A document is kept if it passes the base rules and the mean of its two distances is at most `max_distance`, or slightly more if it has
    fewer than FULL_WORDS words.

    The texts are read twice: for the common words of each language, and to measure them. The measured rows are stored
    once in the shared folder, for the language references and the verdicts; drop columns that aren't needed beforehand."""
    df = df.drop(*(c for c in OUTPUT if c not in (text, lang)))
    language = F.coalesce(F.col(f"`{lang}`").cast("string"), F.lit(""))
    usual_words = stored(common_words(df, text, language, min_words), "common-words")  # Spark then knows how small it is, and doesn't gather a language's documents for the join
    measured = measure_documents(df.withColumn("__lang", language).join(usual_words, "__lang", "left"), text).drop("__usual")
    if not keep_text:
        measured = measured.drop(text)
    measured = stored(measured, "quality")
    long_enough = F.col("n_words") >= min_words
    failed = ~long_enough | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    usual = lambda name, size: F.array(*(F.percentile_approx(F.get(name, F.lit(i)), 0.5, 1000) for i in range(size + 1)))
    references = measured.where(~failed).groupBy("__lang").agg(usual("__classes", len(OTHER_CLASSES)).alias("__usual_classes"), usual("__common", N_COMMON).alias("__usual_common"))
    references = stored(references, "languages")  # small for the same reason
    judged = measured.join(references, "__lang", "left").withColumns(
        {
            "base_failed": failed,
            "character_distance": F.when(long_enough, jensen_shannon(F.col("__classes"), F.col("__usual_classes"))),
            "word_distance": F.when(long_enough, jensen_shannon(F.col("__common"), F.col("__usual_common"))),
        }
    )
    allowed = max_distance + F.greatest(SCATTER * (F.pow("n_words", F.lit(-0.5)) - FULL_WORDS**-0.5), F.lit(0.0))
    near = F.coalesce((F.col("character_distance") + F.col("word_distance")) / 2 <= allowed, F.lit(True))
    return judged.withColumn("kept", ~F.col("base_failed") & near).select(*(f"`{c}`" for c in df.columns if keep_text or c != text), *OUTPUT)
