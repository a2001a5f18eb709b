"""From raw documents to a training mixture, in five stages.

Toxic documents go, near-duplicates are reduced to one, long repeated passages
are cut out, documents that hold benchmark items go, and the rest is mixed to
the target weights. Each stage is a function of (spark, docs, data_dir) that
returns the columns of ``docs``; ``run`` writes each result as Parquet in the
shared folder and hands it to the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgelens.llm import benchmarks, mixing, neardup, suffixes, toxicity
from edgelens.llm.labelled import held_out, labelled_texts
from edgelens.llm.lineage import small
from edgelens.runtime import fresh_dir

EXAMPLES = 8192
# Tokens wanted of each kind of text that is left for mixing, as a share of all present tokens.
TARGETS = {"clean": 0.95, "noisy": 0.05}
UNMET = "unmet_targets"


def _packed(docs: DataFrame) -> DataFrame:
    """Each row as one value beside its id and text, so that its other columns can't clash with a stage's own."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep documents whose nearest labelled examples speak for a toxicity below one half."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(F.col("doc_id"), 5, 0))
    examples = labelled_texts(docs, labels, "toxic", EXAMPLES)
    return toxicity.score_toxicity(_packed(docs), examples, keep=["row"]).where("score < 0.5").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of each group of near-duplicates.

    Of rows that share an id one stays; rows without an id all stay.
    """
    kept = neardup.near_duplicates(docs).where("kept and doc_id is not null").select("doc_id").distinct()
    rows = _packed(docs).select("doc_id", "row")
    chosen = rows.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return chosen.unionByName(rows.where("doc_id is null")).select("row.*")


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut every string of 200 bytes that occurs more than once out of the texts; every document stays."""
    stripped = suffixes.without_repeats(_packed(docs), ["row"])
    row = F.col("row").withField("text", F.col("stripped"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("stripped").cast(docs.schema["n_chars"].dataType))
    return stripped.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, also one with other names or numbers."""
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    leaks = benchmarks.benchmark_matches(docs, benchmark).select("doc_id", "text_hash").distinct()
    rows = _packed(docs).withColumn("text_hash", F.xxhash64("text"))
    same = rows["doc_id"].eqNullSafe(leaks["doc_id"]) & (rows["text_hash"] == leaks["text_hash"])
    return rows.join(small(leaks), same, "left_anti").select("row.*")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that clean and noisy text reach their target weights.

    Toxic text has no weight, as it was dropped before; nothing is learned from it here.
    A corpus that cannot reach a target, as one without noisy documents, is mixed as
    closely as it can be, and ``unmet_targets`` names the target.
    """
    labels = mixing.domain_labels(spark.read.parquet(f"{data_dir}/labels.parquet").where("toxic = 0"))
    examples = labelled_texts(docs, labels, "domain", EXAMPLES)
    rates = mixing.mix_known_domains(_packed(docs), examples, TARGETS, ["row"], strict=False)
    copies = rates.select("row", "unmet", F.explode(F.array_repeat(F.lit(1), F.col("copies"))))
    return copies.select("row.*", F.col("unmet").alias(UNMET)) if UNMET not in docs.columns else copies.select("row.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeats),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir`` and return the mixture."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = fresh_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
