"""Exact copies of documents, found by merging sorted runs of digests up a tree.

Every partition of the corpus gives a run: its distinct digests in order, each
with the smallest identifier and the number of its documents.  The runs are then
merged in rounds.  In each, the runs whose numbers differ only in their last
``ROUND_BITS`` bits become one, as that many binomial rounds would do, until a
single run is left.  A run is spread over all tasks by digest, so no task ever
holds one whole, and a text with millions of copies is a single row in each.

Texts are told apart by SHA-256; every merge also compares a second hash and the
length, and stops the job if two texts should ever share a digest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regtriage.llm.steps import stored

# Up to 2 ** ROUND_BITS runs are merged into one in each round.
ROUND_BITS = 4

EXACT_COPIES_SQL = r"""
WITH texts AS (
  SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS normal FROM documents
), sized AS (
  SELECT doc_id, normal, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size
  FROM texts WINDOW same AS (PARTITION BY normal)
)
SELECT doc_id, keep_id, group_size, doc_id = keep_id AS kept, sha256(normal) AS text_sha256 FROM sized
"""


def _merged(runs: DataFrame, run: str) -> DataFrame:
    """Merge the runs to which the expression ``run`` gives the same number."""
    found = runs.groupBy(F.expr(run).alias("run"), "digest").agg(
        F.min("first").alias("first"), F.sum("records").alias("records"), F.min("low").alias("low"), F.max("high").alias("high")
    )
    verified = F.when(F.col("low") == F.col("high"), F.col("first")).otherwise(
        F.raise_error(F.lit("two different texts have the same digest"))
    )
    return found.withColumn("first", verified)


def mark_exact_copies(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal if they are the same once every run of white space (the space
    and the ASCII controls from tab to carriage return) is a single space; null
    counts as empty.  Of equal texts, the row with the smallest doc_id is kept, and
    ``keep_id`` is its id.  Rows without doc_id come last in that order, and of
    rows that repeat a doc_id exactly one is kept.  Other columns are ignored, and
    an empty table gives an empty result.
    """
    normal = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    # The place of a row names its partition (upper bits) and the row in it.
    digests = stored(
        documents.select("doc_id", normal.alias("normal")).select(
            "doc_id", F.unhex(F.sha2("normal", 256)).alias("digest"),
            F.struct(F.xxhash64("normal"), F.octet_length("normal")).alias("check"),
            F.monotonically_increasing_id().alias("place"),
        ).withColumn("run", F.shiftright("place", 33)),
        "digests",
    )
    last = digests.agg(F.max("run")).first()[0] or 0

    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "place")
    runs = _merged(
        digests.select("run", "digest", first.alias("first"), F.lit(1).alias("records"), F.col("check").alias("low"), F.col("check").alias("high")),
        "run",
    )
    root = runs
    for _ in range(0, last.bit_length(), ROUND_BITS):
        root = _merged(root, f"shiftright(run, {ROUND_BITS})")

    # The results go back the same way: to the runs that hold the text, then to their documents.
    shared = root.where("records > 1").select("digest", F.col("first").alias("keeper"), F.col("records").alias("copies"))
    answers = runs.select("run", "digest").join(shared, "digest")
    copied = F.col("keeper").isNotNull()
    return digests.join(answers, ["run", "digest"], "left").select(
        "doc_id",
        F.when(copied, F.col("keeper.doc_id")).otherwise(F.col("doc_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("keeper.place") == F.col("place"), F.lit(True)).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
