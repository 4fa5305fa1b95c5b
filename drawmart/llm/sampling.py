"""Document fingerprints by consistent weighted sampling.

A document is its words, weighted by how often they occur. For each of a
fingerprint's positions every weighted word draws a value that depends on
nothing but the word, its weight and the position, and the least value is kept.
With gamma-distributed draws two documents keep the same value with a
probability equal to the generalised Jaccard similarity of their weights: the
sum of the lesser weights over the sum of the greater ones. So the share of
equal positions estimates that similarity.

Everything runs as DataFrame expressions. Texts are dealt out by document once;
words are counted and sampled where the text lies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from drawmart.llm.corpus import read_corpus, stored

SAMPLES = 32


def uniform(bits: str, shift: int, width: int) -> str:
    """SQL for a number between 0 and 1 from ``width`` bits of a hash."""
    return f"((shiftrightunsigned({bits}, {shift}) & {(1 << width) - 1}) + 0.5D) * {2.0 ** -width!r}D"


def _draw(k: int) -> F.Column:
    """The value, as a logarithm, that a word with hash ``word`` and log-weight ``weight`` draws at position k.

    With r, c from Gamma(2, 1) and b uniform, t = floor(weight / r + b) is the
    step of the weight's logarithm, and c / exp(r (t - b + 1)) the draw. A
    Gamma(2, 1) value is minus the logarithm of two uniform ones' product.
    """
    one, two = f"xxhash64(word, {2 * k})", f"xxhash64(word, {2 * k + 1})"
    r = f"-ln({uniform(one, 0, 21)} * {uniform(one, 21, 21)})"
    b = uniform(one, 42, 21)
    c = f"ln(-ln({uniform(two, 0, 32)} * {uniform(two, 32, 32)}))"
    return F.expr(f"{c} - ({r}) * (floor(weight / ({r}) + {b}) - {b} + 1D)")


def fingerprints(texts: DataFrame, by: list[str], samples: int = SAMPLES) -> DataFrame:
    """``by`` and ``fingerprint`` (an array of ints) of every text.

    ``by`` names the columns that tell the rows of ``texts`` apart. Words end
    at ASCII white space. Null and empty texts have one empty word, so they are
    alike; equal texts have equal fingerprints.
    """
    trimmed = F.btrim(F.coalesce("text", F.lit("")), F.lit(" \t\n\x0b\f\r"))
    counts = (texts.select(*by, F.explode(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("w"))
              .select(*by, F.xxhash64("w").alias("word")).groupBy(*by, "word").agg(F.count("*").alias("n"))
              .select(*by, "word", F.ln("n").alias("weight")))
    least = counts.groupBy(*by).agg(*[F.min(_draw(k)).alias(f"s{k}") for k in range(samples)])
    return least.select(*by, F.array(*[F.xxhash64(f"s{k}").bitwiseAND(F.lit(0x7FFFFFFF)).cast("int")
                                       for k in range(samples)]).alias("fingerprint"))


def likeness(a: str, b: str) -> F.Column:
    """The share of positions in which two fingerprints agree."""
    same = F.zip_with(a, b, lambda x, y: (x == y).cast("int"))
    return F.aggregate(same, F.lit(0), lambda total, x: total + x) / F.size(a)


def as_text(fingerprint: str) -> F.Column:
    """A fingerprint as eight hexadecimal digits for each position."""
    return F.array_join(F.transform(fingerprint, lambda x: F.lower(F.lpad(F.hex(x), 8, "0"))), "")


def next_rows(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` with the row that follows by ``key`` (null first) as ``next``, the first after the last.

    Rows are dealt out by ranges of the key, and the ranges written down. Each
    is sorted on its own, and its last row goes on with the first of the next.
    """
    columns = [key, *[c for c in rows.columns if c != key]]
    row = F.struct(*columns)
    parts = stored(rows.repartitionByRange(key).withColumn("part", F.spark_partition_id()), "ranges")
    whole = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = (parts.groupBy("part").agg(F.min(row).alias("head"))  # one row for each range
             .select(F.col("part").alias("p"), F.coalesce(F.lead("head").over(Window.orderBy("part")),
                                                          F.first("head").over(whole)).alias("head")))
    within = Window.partitionBy("part").orderBy(*columns)
    return (parts.withColumn("after", F.lead(row).over(within)).join(heads, F.col("part") == F.col("p"))
            .select(*rows.columns, F.coalesce("after", "head").alias("next")))


def edited_fingerprints(docs: DataFrame, samples: int = SAMPLES) -> DataFrame:
    """Each document's fingerprint beside those of an edited copy and of the next document.

    In the edited copy the last half of the characters is replaced by the first
    as many (or all) of the next document by ``doc_id``. Null texts count as
    empty. Rows that repeat both ``doc_id`` and text are one document in this
    order and each get its result.
    """
    # A row is known by two numbers that are never null: its id and a hash of the rest.
    at = ["id", "print"]
    texts = docs.select("doc_id", F.coalesce("doc_id", F.lit(0)).alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("print", F.xxhash64("text", F.col("doc_id").isNull()))
    rows = stored(texts.select("doc_id", *at, F.char_length("text").cast("long").alias("n_chars")), "document-sizes")
    order = stored(next_rows(rows.distinct(), "doc_id").select(*at, "n_chars", "next.id", "next.print").toDF(
        *at, "n_chars", "next_id", "next_print"), "document-order")
    # Texts are dealt out once; all that follows works where they lie, but for the
    # pieces that go to the document before.
    own = texts.select(*at, "text").repartition(*at).dropDuplicates(at)
    before = order.select(F.col("next_id").alias("id"), F.col("next_print").alias("print"), F.col("id").alias("to_id"),
                          F.col("print").alias("to_print"), F.floor(F.col("n_chars") / 2).cast("int").alias("half"))
    pieces = (own.join(before, at)
              .select(F.col("to_id").alias("id"), F.col("to_print").alias("print"), "half",
                      F.expr("left(text, half)").alias("added")))
    edited = own.join(pieces, at).select(
        *at, F.concat(F.expr("left(text, char_length(text) - half)"), "added").alias("text"))
    prints = stored(fingerprints(own, at, samples)
                    .join(fingerprints(edited, at, samples).withColumnRenamed("fingerprint", "edited_fingerprint"), at)
                    .join(edited.select(*at, F.sha2("text", 256).alias("edited_sha256")), at), "fingerprints")
    following = prints.select(F.col("id").alias("next_id"), F.col("print").alias("next_print"),
                              F.col("fingerprint").alias("next_fingerprint"))
    return (rows.join(prints, at).join(order.drop("n_chars"), at).join(following, ["next_id", "next_print"])
            .select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"))


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprints of all documents and of their edited copies, and how alike they are."""
    found = edited_fingerprints(read_corpus(spark, base))
    return found.select("doc_id", "n_chars", "edited_sha256", as_text("fingerprint").alias("fingerprint"),
                        as_text("edited_fingerprint").alias("edited_fingerprint"),
                        likeness("fingerprint", "edited_fingerprint").alias("near_edited"),
                        likeness("fingerprint", "next_fingerprint").alias("near_next"))
