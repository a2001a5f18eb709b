"""Benchmark decontamination by templates, so that changed numbers and names don't hide a copy.

Numbers, names and units become typed placeholders. Documents and benchmark
items are compared by windows of the resulting words, joined on their hash. A
copied question whose values were exchanged still matches; its values must then
map one to one onto the item's, or the likeness is a common phrase's. Values are
compared per alignment, the distance between a window's place in the document
and in the item, so that other questions in the same document don't interfere.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.llm.lineage import cut, small

# Private-use characters mark a name and a unit, so that no text holds them as words.
NAME, UNIT, NUMBER = "\ue001", "\ue002", "0"
# A unit counts only right after a number.
UNITS = "km|cm|mm|m|kg|g|mg|lb|lbs|miles?|feet|ft|inch(?:es)?|l|ml|h|hours?|min|minutes?|s|seconds?|days?|weeks?|years?"
MONEY = "usd|eur|gbp|dollars?|euros?|pounds?|cents?|percent"


def marked_words(text: Column) -> Column:
    """The words and numbers of a text in lower case; names and units carry their mark in front.

    A name is a capitalised word inside a sentence.
    """
    names = F.regexp_replace(text, r"(?<=[\p{Ll}\p{N},;] )(?=\p{Lu}\p{Ll})", NAME)
    units = F.regexp_replace(F.lower(names), rf"(?<=[0-9] ?)(?=(?:{UNITS}|{MONEY})\b)", UNIT)
    return F.regexp_extract_all(units, F.lit(rf"[{NAME}{UNIT}]?[\p{{L}}\p{{M}}]+|[0-9]+(?:[.,:/][0-9]+)*"), F.lit(0))


def _is_slot(word: Column) -> Column:
    # Words start with a letter, a digit or a mark; plain comparisons are much cheaper than a pattern here.
    return (word < ":") | word.between(NAME, UNIT + "\U0010ffff")


def template(words: Column) -> Column:
    """Marked words with every slot reduced to its type."""
    return F.transform(
        words, lambda w: F.when(w < ":", F.lit(NUMBER)).when(_is_slot(w), F.substring(w, 1, 1)).otherwise(w)
    )


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` refers to it.

    A plain column would be copied into every place that names it, inside
    lambdas too, and be computed again for each element.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _window(at: Column, inside: Column, plain: Column, length: int, slots: bool) -> Column:
    """A window's start and hash, with its slot values if asked.

    Where half of the words or more are slots, the template ``plain`` alone says
    too little, as in a list of numbers, and the hash is that of the words themselves.
    """

    def described(values: Column) -> Column:
        key = F.xxhash64(F.when(2 * F.size(values) < length, plain).otherwise(inside)).alias("key")
        return F.struct(at.alias("at"), key, *([values.alias("values")] if slots else []))

    return _once(F.filter(inside, _is_slot), described)


def template_windows(text: Column, width: int, step: int, slots: bool) -> Column:
    """Every ``step``-th window of ``width`` template words."""

    def windows(words: Column, plain: Column) -> Column:
        starts = F.when(F.size(plain) >= width, F.sequence(F.lit(1), F.size(plain) - width + 1, F.lit(step)))
        return F.transform(starts, lambda at: _window(at, F.slice(words, at, width), F.slice(plain, at, width), width, slots))

    return _once(marked_words(text), lambda words: _once(template(words), lambda plain: windows(words, plain)))


def whole_windows(text: Column, lengths: list[int], slots: bool) -> Column:
    """Like ``template_windows``, with a window of each of the ``lengths`` at every word.

    A mark on the first word is left out, as it depends on the text before it.
    """

    def windows(words: Column) -> Column:
        def window(at: Column, length: int) -> Column:
            first = F.translate(F.get(words, at - 1), NAME + UNIT, "")
            inside = F.concat(F.array(first), F.slice(words, at + 1, length - 1))
            return _once(inside, lambda inside: _window(at, inside, template(inside), length, slots))

        def of_length(length: int) -> Column:
            starts = F.when(F.size(words) >= length, F.sequence(F.lit(1), F.size(words) - length + 1))
            return F.coalesce(F.transform(starts, lambda at: window(at, length)), F.array())

        return F.concat(*(of_length(length) for length in lengths))

    return _once(marked_words(text), windows)


def _one_to_one(pairs: Column) -> Column:
    """Whether distinct ``pairs`` of slot values give each value one partner."""
    return (F.size(pairs) == F.size(F.array_distinct(pairs["item_values"]))) & (
        F.size(pairs) == F.size(F.array_distinct(pairs["values"]))
    )


def _agreeing_windows(alignments: Column) -> Column:
    """How many of the item's windows the alignments hold whose slot values map one to one together.

    Alignments (found, pairs) are joined in their order; one that contradicts those before it is left out.
    """

    def join(known: Column, new: Column) -> Column:
        def with_new(pairs: Column) -> Column:
            joined = F.struct(F.array_union(known["found"], new["found"]).alias("found"), pairs.alias("pairs"))
            return F.when(_one_to_one(pairs), joined).otherwise(known)

        return _once(F.array_union(known["pairs"], new["pairs"]), with_new)

    nothing = F.struct(
        F.array().cast("array<int>").alias("found"),
        F.array().cast("array<struct<item_values:string,values:string>>").alias("pairs"),
    )
    return F.aggregate(alignments, nothing, join, lambda known: F.size(known["found"]))


def benchmark_matches(
    docs: DataFrame, benchmark: DataFrame, width: int = 6, step: int = 3, min_share: float = 0.5
) -> DataFrame:
    """Pairs of a document (doc_id, text) and a benchmark item (item_id, text) that it contains.

    A pair is found wherever ``width + step - 1`` template words in a row agree,
    and reported if the document holds at least ``min_share`` of the item's
    windows in alignments whose slot values map one to one. The longest
    alignment comes first; others, as after an inserted word, add to it unless
    they contradict it. An item of at most that many words is also looked for as
    a whole, at every place. Returns doc_id, ``text_hash`` (xxhash64 of the text;
    it tells apart rows that share an id), item_id and ``share``. Null texts and
    texts without words match nothing; repeated rows count once.
    """
    least = width + step - 1
    items = cut(benchmark.select("item_id", "text", F.size(marked_words(F.col("text"))).alias("words")).distinct())
    lengths = sorted(r.words for r in items.where(F.col("words").between(1, least)).select("words").distinct().collect())

    def all_windows(text: Column, step: int, slots: bool) -> Column:
        parts = [template_windows(text, width, step, slots), *([whole_windows(text, lengths, slots)] if lengths else [])]
        return F.concat(*(F.coalesce(part, F.array()) for part in parts))

    def item_windows(rows: DataFrame, whole: bool, found: Column) -> DataFrame:
        item = F.struct("item_id", F.xxhash64("text").alias("item_hash"), F.lit(whole).alias("whole")).alias("item")
        return rows.select(item, F.inline(found)).withColumnsRenamed({"at": "item_at", "values": "item_values"})

    windows = item_windows(items.where(F.col("words") >= least), False, template_windows(F.col("text"), width, 1, True))
    for length in lengths:
        short = items.where(F.col("words") == length)
        windows = windows.unionByName(item_windows(short, True, whole_windows(F.col("text"), [length], True)))
    windows = cut(windows)
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    touched = cut(
        rows.select("doc_id", "text_hash", F.inline(all_windows(F.col("text"), step, False)))
        .join(small(windows.select("key").distinct()), "key", "left_semi")
        .select("doc_id", "text_hash")
        .distinct()
    )
    same = rows["doc_id"].eqNullSafe(touched["doc_id"]) & (rows["text_hash"] == touched["text_hash"])
    suspects = rows.join(small(touched), same, "left_semi").distinct()
    found = suspects.select("doc_id", "text_hash", F.inline(all_windows(F.col("text"), 1, True)))
    alignments = (
        found.join(small(windows), "key")
        .groupBy("doc_id", "text_hash", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(
            F.collect_set("item_at").alias("found"),
            F.array_distinct(F.flatten(F.collect_set(F.arrays_zip("item_values", "values")))).alias("pairs"),
        )
        .where(_one_to_one(F.col("pairs")))
    )
    longest_first = F.array_sort(F.collect_list(F.struct((-F.size("found")).alias("rank"), "shift", "found", "pairs")))
    total = windows.groupBy("item").agg(F.countDistinct("item_at").alias("windows"))
    return (
        alignments.groupBy("doc_id", "text_hash", "item")
        .agg(longest_first.alias("alignments"))
        .join(small(total), "item")
        .withColumn("share", _agreeing_windows(F.col("alignments")) / F.col("windows"))
        .where(F.col("share") >= min_share)
        .groupBy("doc_id", "text_hash", "item.item_id")
        .agg(F.max("share").alias("share"))
    )


def leaked_benchmarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every pair of a document and a benchmark item that it contains."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return benchmark_matches(docs, benchmark).select("doc_id", "item_id", "share")
