"""Removes lines that repeat an earlier line of the corpus, up to one edited word.

Lines are compared as word sequences, with case and spacing left aside.  In
scripts that put no blanks between words, every character counts as a word.  For
every word of a line, the line without that word is a variant.  Two lines are
within one replaced word exactly when they share the variant of one place, and
within one inserted word when one of them is a variant of the other, so lines meet
by hashed variants and are then checked.  As such lines also share their first or
their last half, only lines that have a half in common with another emit variants.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sitecat.llm.documents import text_of
from sitecat.session import scratch_path

FEWEST_WORDS_EDITED = 10
BROADCAST_LINES = 1_000_000
BLANKS = " \t\r\f\x0b"
_SCRIPTS = "".join(rf"\p{{Is{script}}}" for script in ("Han", "Hiragana", "Katakana", "Bopomofo", "Yi", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan"))
# Most characters are outside of the first two ranges, which are far quicker to test than scripts.
UNSPACED = rf"[\x{{2EA}}\x{{2EB}}\x{{E00}}-\x{{10FFFF}}&&[^\x{{2000}}-\x{{2BFF}}]&&[{_SCRIPTS}]]"


def _lines(documents: DataFrame) -> DataFrame:
    """(doc_id, tie, line, of) of every line that is not blank, in lower case; ``tie`` tells documents with one doc_id apart."""
    text = F.lower(text_of())
    for blank in BLANKS[1:]:
        text = F.replace(text, F.lit(blank), F.lit(" "))
    split = documents.select("doc_id", F.xxhash64(text_of()).alias("tie"), F.posexplode(F.split(text, "\n")).alias("line", "of"))
    return split.filter(F.trim("of") != "")


def _with_words(lines: DataFrame) -> DataFrame:
    """``lines`` with ``words``, joined by one space, and their number ``n`` in place of ``of``."""
    # Only text beyond ASCII is searched for characters to set apart.
    apart = F.when(F.octet_length("of") > F.char_length("of"), F.regexp_replace("of", UNSPACED, " $0 ")).otherwise(F.col("of"))
    single = F.when(F.contains("of", F.lit("  ")), F.regexp_replace("of", " +", " ")).otherwise(F.col("of"))
    return lines.withColumn("of", apart).withColumn("words", F.trim(single)).withColumn("n", F.size(F.split("words", " "))).drop("of")


def _halves(words: Column, n: Column, fewest_words: int) -> Column:
    """Hashes of the first and of the last half; lines within one edit share one, whichever of them is longer."""
    found = []
    for half in (F.floor((n - 1) / 2).cast("int"), F.floor(n / 2).cast("int")):
        for end, count in enumerate((half, -half)):
            found.append(F.xxhash64(F.lit(end), half, F.call_function("substring_index", words, F.lit(" "), count)))
    return F.when(n >= fewest_words, F.array_distinct(F.array(*found))).otherwise(F.array().cast("array<bigint>"))


def _xor(numbers: Column) -> Column:
    return F.reduce(numbers, F.lit(0).cast("bigint"), lambda a, b: a.bitwiseXOR(b))


def _variants(lines: DataFrame) -> DataFrame:
    """(first, without, variant) of every line in (first, words): the line without each of its words, and whole (-1)."""
    each = F.split("words", " ")
    hashed = lines.select(
        "first",
        F.transform(each, lambda word, i: F.xxhash64(word, i)).alias("here"),
        F.transform(each, lambda word, i: F.xxhash64(word, i - 1)).alias("earlier"),  # where words stand if one before them is missing
    )
    n = F.size("here")
    hashed = hashed.withColumn("moved", F.zip_with("here", "earlier", lambda a, b: a.bitwiseXOR(b))).withColumn("block", F.ceil(F.sqrt(n)).cast("int"))
    # Sums up to each word are built from those of blocks, so that long lines take no quadratic time.
    starts = F.sequence(F.lit(0), n - 1, F.col("block"))
    hashed = hashed.withColumn("sums", F.transform(starts, lambda start: _xor(F.slice("moved", start + 1, F.col("block")))))
    hashed = hashed.withColumn("before", F.transform(F.sequence(F.lit(0), F.size("sums") - 1), lambda k: _xor(F.slice("sums", F.lit(1), k))))
    hashed = hashed.withColumn("all", _xor(F.col("earlier")))

    def without(own: Column, i: Column) -> Column:
        k = F.floor(i / F.col("block")).cast("int")
        inside = _xor(F.slice("moved", k * F.col("block") + 1, i - k * F.col("block")))
        return F.xxhash64(n - 1, F.col("all").bitwiseXOR(own).bitwiseXOR(F.get("before", k)).bitwiseXOR(inside))

    whole = F.array(F.xxhash64(n, _xor(F.col("here"))))
    emitted = hashed.select("first", F.posexplode(F.concat(whole, F.transform("earlier", without))).alias("at", "variant"))
    return emitted.select("first", (F.col("at") - 1).alias("without"), "variant")


def _earlier_lines(variants: DataFrame) -> DataFrame:
    """(first, other): lines with an earlier one that shares a variant as lines within one edit do."""
    same_place, any_place = Window.partitionBy("variant", "without"), Window.partitionBy("variant")
    whole = F.col("without") < 0
    met = variants.repartition("variant").select(
        "first",
        F.min("first").over(same_place).alias("replaced"),
        F.when(whole, F.min(F.when(~whole, F.col("first"))).over(any_place)).otherwise(F.min(F.when(whole, F.col("first"))).over(any_place)).alias("inserted"),
    )
    return met.select("first", F.explode(F.array("replaced", "inserted")).alias("other")).filter("other < first").distinct()


def within_one_edit(a: Column, b: Column) -> Column:
    """Whether two arrays of words differ in one inserted, deleted or replaced word at most."""
    n, m = F.size(a), F.size(b)
    differs = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    at = F.array_position(differs, True).cast("int")  # from 1; 0 if the arrays are equal
    rest = lambda words, start: F.slice(words, start, F.greatest(F.size(words) - start + 1, F.lit(0)))
    return (
        F.when(at == 0, True)
        .when(n == m, rest(a, at + 1) == rest(b, at + 1))
        .when(n == m + 1, rest(a, at + 1) == rest(b, at))
        .when(m == n + 1, rest(a, at) == rest(b, at + 1))
        .otherwise(False)
    )


def repeated_lines(documents: DataFrame, fewest_words: int = FEWEST_WORDS_EDITED) -> DataFrame:
    """(doc_id, tie, removed): the numbers, from 0, of the lines to remove from each document that has any.

    The earliest occurrence by doc_id, text hash and line number stays.  A line
    goes if any earlier line equals it or, where both have ``fewest_words`` or
    more, is within one edited word of it.
    """
    if fewest_words < 3:  # halves of shorter lines may be empty
        raise ValueError(f"fewest_words must be 3 or more, not {fewest_words}")
    spark = documents.sparkSession
    path = scratch_path(spark, "lines")
    lines = _lines(documents)
    place = F.struct("doc_id", "tie", "line")
    halves = _halves(F.col("words"), F.col("n"), fewest_words)
    _with_words(lines).select("doc_id", "tie", "line", F.xxhash64("words").alias("hash"), halves.alias("halves")).write.parquet(f"{path}/lines")
    listed = spark.read.parquet(f"{path}/lines")
    listed.groupBy("hash").agg(F.min(place).alias("first"), F.first("halves").alias("halves")).write.parquet(f"{path}/distinct")
    distinct = spark.read.parquet(f"{path}/distinct")

    halves = distinct.select("hash", F.explode("halves").alias("half"))
    common = halves.groupBy("half").agg(F.min("hash").alias("x"), F.max("hash").alias("y")).filter("x != y").select("half")
    close = halves.join(common, "half", "left_semi").select("hash").distinct()
    distinct.join(close, "hash", "left_semi").select("first").write.parquet(f"{path}/close")
    close = spark.read.parquet(f"{path}/close")
    few = close.count() <= BROADCAST_LINES
    # The words of each of these lines, read where it first occurs.
    chosen = lines.select(place.alias("first"), "of").join(F.broadcast(close) if few else close, "first", "left_semi")
    _with_words(chosen).select("first", "words").dropDuplicates(["first"]).write.parquet(f"{path}/words")
    words = spark.read.parquet(f"{path}/words")

    others = words.select(F.col("first").alias("other"), F.col("words").alias("other_words"))
    met = _earlier_lines(_variants(words)).join(words, "first").join(others, "other")
    checked = met.filter(within_one_edit(F.split("words", " "), F.split("other_words", " ")))
    edited = checked.select("first").distinct().withColumn("edited", F.lit(True))

    verdict = distinct.select("hash", "first").join(edited, "first", "left")
    judged = listed.select("doc_id", "tie", "line", "hash").join(verdict, "hash")
    repeats = judged.filter(F.col("edited").isNotNull() | ~place.eqNullSafe(F.col("first")))
    return repeats.groupBy("doc_id", "tie").agg(F.collect_set("line").alias("removed"))


def remove_repeated_lines(documents: DataFrame, fewest_words: int = FEWEST_WORDS_EDITED) -> DataFrame:
    """The documents with repeated lines taken out of ``text``, and ``n_lines`` and ``n_removed``.

    Lines of fewer than ``fewest_words`` words, 3 at least, are only compared whole: one
    other word mostly gives a short line another meaning.  Longer ones also go if
    they are within one edited word of an earlier line.

    ``n_lines`` counts the lines before.  All documents stay, also those left
    without text; null texts stay null.  Rows equal in doc_id and text count as
    one document and all keep the same lines.  Existing columns of the two names
    are replaced.
    """
    kept = documents.drop("n_lines", "n_removed")
    removed = repeated_lines(documents, fewest_words).select(F.col("doc_id").alias("_doc_id"), F.col("tie").alias("_tie"), F.col("removed").alias("_removed"))
    joined = kept.join(removed, kept["doc_id"].eqNullSafe(F.col("_doc_id")) & (F.xxhash64(text_of()) == F.col("_tie")), "left")
    lines = F.split("text", "\n")
    left = F.filter(lines, lambda _, i: ~F.array_contains("_removed", i))
    text = F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join(left, "\n"))
    counts = {
        "n_lines": F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)),
        "n_removed": F.when(F.col("_removed").isNull(), 0).otherwise(F.size("_removed")),
    }
    return joined.withColumns(counts).withColumn("text", text).drop("_doc_id", "_tie", "_removed")
