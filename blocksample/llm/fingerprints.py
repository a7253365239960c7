"""Document fingerprints by consistent weighted sampling.

A text is a set of terms weighted by how often they occur.  For every sample,
each term draws r and c from a gamma distribution and b from a uniform one, all
fixed by a hash of the term.  Its weight w gives t = floor(ln(w) / r + b) and the
value ln(c) - r * (t - b + 1); the smallest value of a text is its sample.  Two
texts agree on a sample with a chance equal to their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.

Everything is built from DataFrame functions.  Documents travel once, in ranges
of ids; each range also gets the first document of the next one, so that every
document finds its successor nearby.  Counting terms and taking minima then
need no further exchange.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .storage import staged

GROUPS = 4
SAMPLES_PER_GROUP = 8
DRAWS = 1 << 14
RANGES_PER_PARTITION = 4  # counts of terms take more memory than texts
RATIOS = (0.6180339887498949, 0.4142135623730951)  # irrational steps spread the second factor evenly
LOWEST_ID = -(1 << 63)
UNSPACED = r"[\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]"
TERM = rf"{UNSPACED}|[^\s\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF]+"


def _gamma_draws(ratio: float) -> Column:
    """Evenly spread draws of a gamma distribution of shape 2, another order for each ``group``."""
    return F.transform(F.sequence(F.lit(0), F.lit(DRAWS - 1)), lambda j: -F.ln((j + 0.5) / DRAWS) - F.ln(
        (((j + 0.5) * ratio + F.col("group") * 0.1234) % 1.0) + 1e-9))


def _draw_table(like: DataFrame) -> DataFrame:
    """One row of draws per group of samples; its size doesn't depend on the data."""
    groups = like.sparkSession.range(GROUPS).select(F.col("id").cast("int").alias("group"))
    return groups.select("group", _gamma_draws(RATIOS[0]).alias("r"),
                         F.transform(_gamma_draws(RATIOS[1]), F.ln).alias("ln_c"))


def _sample(number: int, ln_weight: str) -> Column:
    """Smallest value over the terms of a text for one sample of the row's group."""
    bits = F.xxhash64("seed", F.lit(number))
    r = F.get("r", bits.bitwiseAND(F.lit(DRAWS - 1)).cast("int"))
    ln_c = F.get("ln_c", F.shiftright(bits, 16).bitwiseAND(F.lit(DRAWS - 1)).cast("int"))
    b = F.shiftrightunsigned(bits, 40) * 2.0 ** -24
    return F.min(ln_c - r * (F.floor(F.col(ln_weight) / r + b) - b + 1))


def term_arrays(text: Column) -> Column:
    """Lower-cased terms of a text: what white space separates, or single
    characters where a script without spaces occurs."""
    return F.when(text.rlike(UNSPACED), F.regexp_extract_all(F.lower(text), F.lit(TERM), F.lit(0))).otherwise(
        F.split(F.lower(text), r"\s+"))


def weighted_samples(terms: DataFrame, keys: list[str], weight_cols: list[str]) -> DataFrame:
    """Samples of one or more weighted term sets per row, as arrays named like
    ``weight_cols``.

    ``terms`` has a row per occurrence: the ``keys`` of its text, a ``term``, and
    what it adds to each weight.  A set without weights has no samples (null).
    If ``terms`` is partitioned by one of the keys, nothing is shuffled.
    """
    weights = terms.where("term != ''").groupBy(*keys, F.xxhash64("term").alias("term")).agg(
        *[F.sum(c).alias(c) for c in weight_cols])
    drawn = (weights.select(*keys, "term", *[F.when(F.col(c) > 0, F.ln(c)).alias(c) for c in weight_cols],
                            F.explode(F.array(*map(F.lit, range(GROUPS)))).alias("group"))
             .join(F.broadcast(_draw_table(terms)), "group").withColumn("seed", F.xxhash64("term", "group")))
    names = {c: [f"{c}_{i}" for i in range(SAMPLES_PER_GROUP)] for c in weight_cols}
    lowest = drawn.groupBy(*keys, "group").agg(
        *[_sample(i, c).alias(names[c][i]) for i in range(SAMPLES_PER_GROUP) for c in weight_cols])
    groups = lowest.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(
        "group", *[F.array(*names[c]).alias(c) for c in weight_cols]))).alias("groups"))
    return groups.select(*keys, *[F.when(F.col("groups")[0][c][0].isNotNull(), F.flatten(
        F.col("groups").getField(c))).alias(c) for c in weight_cols])


def likeness(a: Column, b: Column) -> Column:
    """Share of equal samples; two texts without terms are alike."""
    equal = F.size(F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda same: same))
    return F.when(a.isNull() & b.isNull(), 1.0).when(a.isNull() | b.isNull(), 0.0).otherwise(equal / F.size(a))


def fingerprint(samples: Column) -> Column:
    """Eight hexadecimal digits per sample; empty without samples."""
    digits = F.transform(samples, lambda x: F.lpad(F.hex(F.shiftrightunsigned(F.xxhash64(x), 32)), 8, "0"))
    return F.coalesce(F.array_join(digits, ""), F.lit(""))


def _range_starts(ids: DataFrame, ranges: int) -> list[int]:
    """Smallest id of each of about ``ranges`` ranges with equal numbers of rows."""
    starts = (ids.repartitionByRange(ranges, "id").groupBy(F.spark_partition_id().alias("range"))
              .agg(F.min("id").alias("start")))
    return sorted(r["start"] for r in starts.collect())


def _number_of_range(starts: list[int], id_col: Column) -> Column:
    """How many of the sorted ``starts`` lie at or below the id, less one.

    Two short counts replace one through all starts.
    """
    step = max(1, round(len(starts) ** 0.5))
    parts = [starts[i:i + step] for i in range(0, len(starts), step)]

    def at_most(values: list[Column]) -> Column:
        return reduce(add, [F.when(v <= id_col, 1).otherwise(0) for v in values])

    part = at_most([F.lit(p[0]) for p in parts]) - 1
    inside = [F.get(F.array(*[F.lit(p[i] if i < len(p) else None).cast("long") for p in parts]), part)
              for i in range(step)]
    return part * step + at_most(inside) - 1


def with_next_text(docs: DataFrame) -> DataFrame:
    """Pair each text with that of the next id; after the last comes the first.

    ``docs`` has ``id`` (never null) and ``text``.  Adds ``next_text`` and the
    keys ``range`` and ``row``, in order within a range.  Each range ends with a
    ``guest``, the first document of the next range.
    """
    spark = docs.sparkSession
    starts = _range_starts(docs.select("id"),
                           RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")))
    starts = starts or [LOWEST_ID]
    placed = docs.withColumn("range", _number_of_range(starts, F.col("id")))
    home = F.struct(F.col("range"), F.lit(False).alias("guest"))
    before = F.struct(F.pmod(F.col("range") - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("guest"))
    opens = F.get(F.array(*map(F.lit, starts)), F.col("range")) == F.col("id")
    dealt = placed.select("id", "text", F.explode(
        F.when(opens, F.array(home, before)).otherwise(F.array(home))).alias("at")).select(
        "id", "text", "at.*").where("range is not null").repartitionById(len(starts), "range")
    order = Window.partitionBy("range").orderBy("guest", "id", F.xxhash64("text"))
    return dealt.select("range", "guest", "id", "text", F.row_number().over(order).alias("row"),
                        F.coalesce(F.lead("text").over(order), F.lit("")).alias("next_text"))


def fingerprinted_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text, and a copy whose last quarter gives way to the
    beginning of the next document.

    Returns one row per input row: the id, ``n_chars``, ``edited_sha256``, both
    fingerprints, ``near_edited`` (likeness of the text and its edited copy) and
    ``near_next`` (of the text and the next one).  A null text counts as empty;
    a null id comes before all others; rows that repeat an id follow each other;
    an empty table gives an empty result.  Ids are integers.
    """
    texts = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(LOWEST_ID)).alias("id"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    size = F.length("text")
    replaced = F.floor(size / 4).cast("int")
    both = with_next_text(texts).withColumn("edited", F.concat(
        F.substring(F.col("text"), F.lit(1), size - replaced), F.substring(F.col("next_text"), F.lit(1), replaced)))
    # Up to the last space before the cut, both texts have the same terms.
    kept = F.substring(F.col("text"), F.lit(1), size - replaced)
    same = F.when(F.contains(kept, F.lit(" ")), F.length(kept) - F.instr(F.reverse(kept), " ") + 1).otherwise(0)
    parts = both.withColumn("same", same).select("range", "row", F.explode(F.array(*[
        F.struct(part.alias("part"), F.lit(old).alias("text"), F.lit(new).alias("edited")) for part, old, new in (
            (F.substring(F.col("text"), F.lit(1), F.col("same")), 1, 1),
            (F.substring(F.col("text"), F.col("same") + 1, F.length("text")), 1, 0),
            (F.substring(F.col("edited"), F.col("same") + 1, F.length("edited")), 0, 1))])).alias("part"))
    terms = parts.select("range", "row", "part.text", "part.edited", F.explode(term_arrays(F.col("part.part"))).alias("term"))
    samples = weighted_samples(terms, ["range", "row"], ["text", "edited"])
    described = both.select("range", "row", "guest", "id", size.cast("long").alias("n_chars"),
                            F.sha2("edited", 256).alias("edited_sha256"))
    known = staged(described.join(samples, ["range", "row"], "left"), "weighted-samples")
    order = Window.partitionBy("range").orderBy("row")
    compared = known.withColumn("next", F.lead("text").over(order)).where("not guest")
    return compared.select(
        F.when(F.col("id") != LOWEST_ID, F.col("id")).alias(id_col), "n_chars", "edited_sha256",
        fingerprint(F.col("text")).alias("fingerprint"), fingerprint(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("text"), F.col("edited")).alias("near_edited"),
        likeness(F.col("text"), F.col("next")).alias("near_next"))
