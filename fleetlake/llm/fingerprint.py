"""Document fingerprints that are sums of paragraph hashes.

Each paragraph (a line that isn't empty) hashes to a vector, and a document's
fingerprint is the sum of these vectors modulo 2^32.  Paragraphs can therefore
come in any order, and one can be added or taken away without reading the
others.

The first number counts paragraphs, the next four tell contents apart.  All
others add up Cauchy distributed values: the difference of two such sums is
Cauchy distributed too, and as wide as the number of paragraphs that only one
of the documents has.  The median difference therefore estimates that number,
however long the documents are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.llm.tables import saved

#: The paragraph count and 128 bits of content: different contents are equal by chance once in 2^128 cases.
EXACT = 5
#: An odd number, so that there is a middle one.  The estimate's standard error is about 14 per cent.
SPREAD = 123
#: Cauchy values are rounded to this part of one.
_UNIT = 64
_MASK = (1 << 32) - 1


def _spread_values(mark: Column) -> Column:
    """Cauchy distributed whole numbers from a hash, one per lane.

    x (p - q x^2) / (1 - x^2) follows tan(pi x / 2) within 0.5 per cent.  Unlike
    a library's tangent, it has the same bits on every machine.
    """
    lanes = F.array(*map(F.lit, range(SPREAD)))
    evenly = F.transform(lanes, lambda lane: (F.xxhash64(mark, lane).bitwiseAND(F.lit((1 << 21) - 1)) + 0.5) / float(1 << 20) - 1.0)
    return F.transform(evenly, lambda x: F.floor(x * (_UNIT * 1.5708 - _UNIT * 0.2976 * x * x) / (1.0 - x * x)))


def _plus(vector: Column, paragraphs: Column, sign: int) -> Column:
    marks = F.transform(paragraphs, lambda p: F.array(F.xxhash64(F.lit(0), p), F.xxhash64(F.lit(1), p)))

    def values(mark: Column) -> Column:
        halves = [half for k in (0, 1) for half in (mark[k].bitwiseAND(F.lit(_MASK)), F.shiftrightunsigned(mark[k], 32))]
        return F.concat(F.array(F.lit(1).cast("long"), *halves), _spread_values(mark[0]))

    return F.aggregate(marks, vector, lambda total, mark: F.zip_with(
        total, values(mark), lambda a, b: (a + sign * b).bitwiseAND(F.lit(_MASK))))


def with_paragraph(vector: Column, paragraph: Column) -> Column:
    """The fingerprint after a paragraph is added."""
    return _plus(vector, F.array(paragraph), 1)


def without_paragraph(vector: Column, paragraph: Column) -> Column:
    """The fingerprint after a paragraph is taken away."""
    return _plus(vector, F.array(paragraph), -1)


def fingerprint(text: Column) -> Column:
    """Vector of a text; null and empty texts have only zeros."""
    paragraphs = F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda p: p != "")
    return _plus(F.array_repeat(F.lit(0).cast("long"), EXACT + SPREAD), paragraphs, 1)


def as_hex(vector: Column) -> Column:
    return F.lower(F.array_join(F.transform(vector, lambda v: F.lpad(F.hex(v), 8, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of paragraphs that two documents have in common; 1 only for equal contents.

    A paragraph counts as often as it occurs.  Where the documents differ in
    length, the share is of their mean length.
    """
    apart = F.zip_with(F.slice(a, EXACT + 1, SPREAD), F.slice(b, EXACT + 1, SPREAD), lambda x, y: F.least(
        (x - y).bitwiseAND(F.lit(_MASK)), (y - x).bitwiseAND(F.lit(_MASK))))
    changed = F.array_sort(apart)[SPREAD // 2] / _UNIT
    both = a[0] + b[0]
    # Different contents share at most all paragraphs of the shorter one, or all but one if they have as many.
    most = F.when(a[0] == b[0], a[0] - 1).otherwise(F.least(a[0], b[0]))
    common = F.greatest(F.lit(0), F.least(most, F.round((both - changed) / 2)))
    return F.when(F.slice(a, 1, EXACT) == F.slice(b, 1, EXACT), 1.0).otherwise(2 * common / both)


def _following(docs: DataFrame) -> DataFrame:
    """Per doc_id the next smaller one (``giver``), and after the least the greatest."""
    ids = saved(docs.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max(F.length("text")).alias("n_chars"))
                .repartitionByRange("doc_id").withColumn("range", F.spark_partition_id()), "fingerprint-ids")
    # One row per range: few enough for a single ordered window.
    edges = (ids.groupBy("range").agg(F.max("doc_id").alias("greatest"))
             .select("range", F.coalesce(F.lag("greatest").over(Window.orderBy("range")),
                                         F.max("greatest").over(Window.partitionBy())).alias("across")))
    inside = F.lag("doc_id").over(Window.partitionBy("range").orderBy("doc_id"))
    return (ids.withColumn("inside", inside).join(edges, "range")
            .select(F.col("doc_id").alias("taker"), F.coalesce("inside", "across").alias("giver"),
                    F.floor(F.coalesce("n_chars", F.lit(0)) / 3).cast("int").alias("wanted")))


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with that of an edited text and of the next document.

    The edit replaces the last third of a text by as many of the first
    characters of the next document in descending doc_id order (after the last
    comes the first).  Returns doc_id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next.  Where several rows share a
    doc_id, the greatest of their openings is the next document's.  A row
    without doc_id loses its last third and has no next document (near_next
    is null).
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    # Both joins need the texts by doc_id and use the same exchange of them.
    named, nameless = docs.where("doc_id IS NOT NULL"), docs.where("doc_id IS NULL")
    given = (named.join(_following(docs), F.col("doc_id") == F.col("giver"))
             .select("taker", F.struct(F.substring("text", F.lit(1), F.col("wanted")).alias("opening"),
                                       fingerprint(F.col("text")).alias("vector")).alias("next"))
             .groupBy("taker").agg(F.max("next").alias("next")))
    followed = named.join(given, F.col("doc_id") == F.col("taker")).select("doc_id", "text", "next").unionByName(
        nameless.select("doc_id", "text", F.lit(None).cast(given.schema["next"].dataType).alias("next")))
    length = F.length("text")
    kept = F.substring("text", F.lit(1), (length - F.floor(length / 3)).cast("int"))
    paired = followed.select(
        "doc_id", length.cast("long").alias("n_chars"), F.concat(kept, F.coalesce("next.opening", F.lit(""))).alias("edited"),
        fingerprint(F.col("text")).alias("own"), F.col("next.vector").alias("next"))
    return (paired.withColumn("changed", fingerprint(F.col("edited")))
            .select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                    as_hex(F.col("own")).alias("fingerprint"), as_hex(F.col("changed")).alias("edited_fingerprint"),
                    likeness(F.col("own"), F.col("changed")).alias("near_edited"),
                    F.when(F.col("next").isNotNull(), likeness(F.col("own"), F.col("next"))).alias("near_next")))
