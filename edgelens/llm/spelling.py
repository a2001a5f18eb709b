"""Grouping of spelling variants: frequent words and the rarer words one edit away from them.

Two words one edit apart are found through pivotal grams. Bigrams are ordered
from rare to common. A word's gram prefix is its three rarest bigrams, and its
pivots are two of these that do not overlap. One edit can touch only one pivot,
and the other one stands in the gram prefix of the word whose prefix reaches
further, so it is enough to look pivots up among gram prefixes.

The edit lies on one side of the shared gram. The other side, up to the word's
start or end, is equal in both words, and so is one half of the side with the
edit. Both are part of the lookup key: they fix the gram's position and keep the
lists short even for a gram that a third of all words contain.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgelens.llm.lineage import cut

# Letters of the words: A-Z, a-z and U+00C0 to U+00FF, which bounds the number of different bigrams.
LETTERS = "A-Za-zÀ-ÿ"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_GRAMS = 3


def word_counts(docs: DataFrame, min_length: int = 6, min_count: int = 5) -> DataFrame:
    """(word, n): the runs of letters in ``text``, A-Z lower-cased, with their number of occurrences.

    Only words of at least ``min_length`` characters and ``min_count``
    occurrences are kept. Null and empty texts have none; repeated rows count again.
    """
    runs = docs.select(F.explode(F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))).alias("run"))
    return (
        runs.groupBy("run")
        .agg(F.count(F.lit(1)).alias("n"))
        .groupBy(F.translate("run", UPPER, LOWER).alias("word"))
        .agg(F.sum("n").alias("n"))
        .where(F.col("n") >= min_count)
    )


def gram_ranks(words: DataFrame) -> dict[str, tuple[int, int]]:
    """Each bigram's place in the order from rare to common, and the number of words with it.

    The alphabet bounds the result: at most 90 * 90 entries.
    """
    grams = F.expr("array_distinct(transform(sequence(1, length(word) - 1), i -> substring(word, i, 2)))")
    counts = words.where("length(word) > 1").select(F.explode(grams).alias("gram")).groupBy("gram").count().collect()
    return {gram: (rank, n) for rank, (n, gram) in enumerate(sorted((n, gram) for gram, n in counts))}


def gram_prefix(word: str, ranks: dict[str, tuple[int, int]]) -> tuple[list[int], int]:
    """Places of the word's rarest bigrams in rising order, and the rank that they reach.

    Further occurrences of the last of them belong to the prefix as well.
    """
    order = [ranks[word[i : i + 2]][0] for i in range(len(word) - 1)]
    reach = sorted(order)[min(PREFIX_GRAMS, len(order)) - 1]
    return [i for i, rank in enumerate(order) if rank <= reach], reach


def pivots(word: str, places: list[int], ranks: dict[str, tuple[int, int]]) -> tuple[int, int]:
    """The two bigrams of a gram prefix that do not overlap and that the fewest words contain.

    Dynamic programming from left to right: each place is paired with the best
    one that ends before it.
    """
    best: tuple[int, int, int] | None = None
    alone: tuple[int, int] | None = None
    waiting = 0
    for at in places:
        while places[waiting] <= at - 2:
            one = (ranks[word[places[waiting] : places[waiting] + 2]][1], places[waiting])
            alone = min(alone or one, one)
            waiting += 1
        if alone:
            pair = (alone[0] + ranks[word[at : at + 2]][1], alone[1], at)
            best = min(best or pair, pair)
    return best[1:]


def lookup_keys(word: str, at: int, change: int, mark: str) -> Iterator[str]:
    """Keys of the bigram at ``at`` for partners that are longer by ``change``; ``mark`` says the same on both sides.

    ``<``: all up to the gram is equal, the edit lies behind it. ``>``: all from
    the gram on is equal. The other side is as long as the shorter word's, and
    the part that the edit spares is its first or its last half.
    """
    for side, equal, rest in (("<", word[: at + 2], word[at + 2 :]), (">", word[at:], word[:at])):
        size = len(rest) + min(change, 0)
        if size >= 0:
            first, last = size // 2, size - size // 2
            yield f"{side}{size}{mark}{equal}|{rest[:first]}"
            yield f"{side}{size}{mark}{equal}||{rest[len(rest) - last :]}"


def near_words(words: DataFrame) -> DataFrame:
    """(a, b), each pair of ``word`` values that differ by exactly one inserted, deleted or replaced character, a < b.

    Words need at least four characters, so that they have two bigrams apart.
    """
    ranks = gram_ranks(words)

    def keys(batches: Iterator[pa.RecordBatch], pivotal: bool) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: list[tuple[str, str, int]] = []
            for word in batch.column(0).to_pylist():
                places, reach = gram_prefix(word, ranks)
                for at in pivots(word, places, ranks) if pivotal else places:
                    for change in (-1, 0, 1):
                        # Partners have to write the same mark: what is one longer here is one shorter there.
                        mark = "=+-"[change if pivotal else -change]
                        found += [(key, word, reach) for key in lookup_keys(word, at, change, mark)]
            for low in range(0, len(found), 50_000):
                part = zip(*found[low : low + 50_000], strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], ["key", "word", "reach"])

    column = words.select("word")
    schema = "key string, word string, reach long"
    pivot = column.mapInArrow(lambda batches: keys(batches, True), schema).toDF("key", "a", "a_reach")
    prefix = column.mapInArrow(lambda batches: keys(batches, False), schema).toDF("key", "b", "b_reach")
    return (
        pivot.join(prefix, "key")
        .where("a_reach <= b_reach and a != b")
        .where(F.levenshtein("a", "b", 1) == 1)
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def spelling_variants(words: DataFrame, ratio: int = 5) -> DataFrame:
    """Each word of ``words`` (word, n) with the form that it probably stands for.

    ``form`` is the most frequent word one edit away (of equally frequent ones
    the first in code-point order) if it is at least ``ratio`` times as frequent,
    else null; ``form_n`` is its count and ``n_near`` the number of words one edit
    away. ``root`` follows the forms to the last one; it is the word itself if it
    has no form. An empty table gives no rows.
    """
    words = cut(words.select("word", "n"))
    pairs = near_words(words)
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    counts = words.select(F.col("word").alias("b"), F.col("n").alias("b_n"))
    best = F.min(F.struct((-F.col("b_n")).alias("order"), F.col("b").alias("form")))
    nearest = both.join(counts, "b").groupBy(F.col("a").alias("word")).agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    likely = -F.col("best.order") >= F.col("n") * ratio
    found = cut(
        words.join(nearest, "word", "left").select(
            "word",
            F.when(likely, F.col("best.form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"),
            F.when(likely, -F.col("best.order")).alias("form_n"),
        )
    )
    roots = last_forms(found.where("form is not null").select("word", "form"))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """(word, root) for the (word, form) rows, with forms followed to the end.

    Each turn doubles the steps taken. As every form is more frequent than its
    word, there are no circles.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        roots = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            return roots
