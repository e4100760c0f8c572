"""Document fingerprints by one-permutation MinHash, in Spark's own functions.

A text's five-word shingles are hashed once. The hash's top bits name one of
``BINS`` bins, and each bin keeps its least hash. A bin that stays empty borrows
from a random bin that has one: it tries bins in an order drawn from its own
number alone, so two texts that leave the same bins empty borrow alike. Of each
bin's hash only the lowest ``BITS`` bits are kept, and :func:`likeness` corrects
for those that agree by chance.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rfmkit.llm.corpus import bucket_count, bucket_of, range_bounds, read_table, text_or_empty

SHINGLE_WORDS = 5
BIN_BITS = 8
BINS = 1 << BIN_BITS
BITS = 8

#: Bins that an empty one tries one by one; then it ranks all that are left.
TRIES = 8

LAST = (1 << 63) - 1


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` reads it in a loop."""
    return F.transform(F.array(value), use)[0]


def shingle_hashes(text: Column) -> Column:
    """64-bit hashes of the text's shingles; with fewer words, of all words as one."""

    def hashes(words: Column) -> Column:
        last = F.greatest(F.size(words) - SHINGLE_WORDS, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.xxhash64(F.slice(words, i + 1, SHINGLE_WORDS)))

    return let(F.split(F.trim(text), r"[\x20\x09-\x0D]+"), hashes)


def fingerprint(text: Column) -> Column:
    """The fingerprint as ``BINS`` integers below ``2 ** BITS``; null for null."""

    def bin_of(value: Column) -> Column:
        return F.shiftrightunsigned(value, 64 - BIN_BITS).cast("int")

    def least(hashes: Column) -> Column:
        return F.filter(hashes, lambda h, i: (i == 0) | (bin_of(h) != bin_of(F.get(hashes, i - 1))))

    def fill(kept: Column) -> Column:
        return let(F.transform(kept, bin_of), lambda bins: F.transform(F.sequence(F.lit(0), F.lit(BINS - 1)), lambda b: borrow(kept, bins, b)))

    def borrow(kept: Column, bins: Column, b: Column) -> Column:
        def held(bin_: Column) -> Column:
            return F.get(kept, F.nullif(F.array_position(bins, bin_), F.lit(0).cast("long")).cast("int") - 1)

        tries = [held(F.pmod(F.xxhash64(b, F.lit(k)), F.lit(BINS)).cast("int")) for k in range(TRIES)]
        ranked = F.array_min(F.transform(kept, lambda h: F.struct(F.xxhash64(b, bin_of(h)).alias("rank"), h.alias("h"))))["h"]
        return F.coalesce(held(b), *tries, ranked).bitwiseAND(F.lit((1 << BITS) - 1)).cast("int")

    return let(F.sort_array(shingle_hashes(text)), lambda hashes: let(least(hashes), fill))


def packed(print_: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(print_, lambda r: F.lpad(F.hex(r), BITS // 4, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common shingles (0 to 1) from two fingerprints."""
    agree = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, e: n + e) / BINS
    chance = 2.0**-BITS
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def with_next_document(docs: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``docs`` with ``next_<column>`` for each of ``columns``: that of the next ``doc_id``.

    The last document is followed by the first. Null ids come last; rows that
    share an id follow each other by their texts' hashes. Ranges of ids are
    handled apart; the first document of each is also sent to the range before it.
    """
    bounds = range_bounds(docs, "doc_id", bucket_count(docs))
    key = F.coalesce(F.col("doc_id"), F.lit(LAST))
    if not bounds:  # no ids at all
        bounds = [LAST]
    own = bucket_of(key, bounds)
    leads = F.array_position(F.lit(bounds), key).cast("int")  # 1 for the first range's first id
    before = F.when(leads == 1, len(bounds) - 1).otherwise(leads - 2)
    places = F.when(leads > 0, F.array(F.struct(own.alias("range"), F.lit(0).alias("copy")), F.struct(before.alias("range"), F.lit(1).alias("copy"))))
    placed = docs.withColumn("_at", F.explode(F.coalesce(places, F.array(F.struct(own.alias("range"), F.lit(0).alias("copy"))))))
    order = Window.partitionBy("_at.range").orderBy("_at.copy", key, F.xxhash64("text"))
    following = placed.withColumns({f"next_{c}": F.lead(c).over(order) for c in columns})
    return following.where(F.col("_at.copy") == 0).drop("_at")


def fingerprint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of edited copies, with how alike they are.

    An edited copy has the document's second half (in code points) replaced by
    the beginning of the next document.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", text_or_empty().alias("text"))
    paired = with_next_document(docs.withColumn("print", fingerprint(F.col("text"))), ("text", "print"))
    n, half = F.length("text"), F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    prints = paired.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), "print", "next_print")
    prints = prints.withColumn("edited_print", fingerprint(F.col("edited")))
    return prints.select(
        "doc_id", "n_chars", F.sha2(F.col("edited"), 256).alias("edited_sha256"),
        packed(F.col("print")).alias("fingerprint"), packed(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )
