"""Find texts that are equal but for white space, with an extendible-hash index on shared files.

Each text has a 64-bit key. The directory has a slot for every value of a key's first bits, and a
bucket owns one or more neighbouring slots. A bucket that is too full is split by one more bit;
when it had only one slot left, the directory doubles first. Bits can't split the copies of one
text, so a bucket that is still too full gets a chain of pages, and rows are dealt to them.

A page is owned by one task, which compares the texts of its keys byte by byte and writes each
different one once, with its number of copies and the best of them. The pages of a chain are then
added up. Everything runs as SQL functions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fathom.llm.anchors import stored
from fathom.sources.tables import read_table

#: Bytes of text in a page, about; longer texts have a page of their own.
PAGE_BYTES = 32 << 20
#: Bits that a directory has beyond those that equally full buckets would need.
SPARE_BITS = 2
#: Texts that hold more than one in so many rows meet their rows by broadcast: there are never more of them.
FREQUENT = 1000
SPACE = " \t\n\x0b\x0c\r"


def without_space(text: Column) -> Column:
    return F.translate(F.coalesce(text, F.lit("")), SPACE, "")


def slot_of(key: Column, bits: int) -> Column:
    """The first bits of a key, as a number."""
    return F.shiftrightunsigned(key, 64 - bits) if bits else F.lit(0).cast("long")


def split_buckets(loads: dict[int, int], bits: int, room: int) -> list[tuple[int, int, int]]:
    """Split buckets until each has room or a single slot: (first slot, slots, pages) of each bucket.

    `loads` has the bytes of each of the 2**bits slots that is not empty.
    """
    buckets = {0: sum(loads.values())}  # by their first bits; all have as many as the directory, or are done
    done = []
    for depth in range(bits + 1):
        slots = 1 << (bits - depth)
        full = {b for b, load in buckets.items() if load > room and depth < bits}
        done += [(b * slots, slots, max(1, -(-load // room))) for b, load in buckets.items() if b not in full]
        # The directory doubles: every full bucket becomes two.
        halves = dict.fromkeys((x for b in full for x in (2 * b, 2 * b + 1)), 0)
        for slot, load in loads.items():
            half = slot >> (bits - depth - 1) if depth < bits else -1
            if half in halves:
                halves[half] += load
        buckets = halves
    return sorted(done)


def directory(entries: DataFrame, room: int) -> tuple[DataFrame, int, int]:
    """The page numbers of every slot (slot, first_page, pages), the bits of a slot, and the number of pages.

    Its size follows the bytes of all texts divided by `room`.
    """
    total = entries.agg(F.sum("size")).first()[0] or 0
    bits = (total // room).bit_length() + SPARE_BITS
    loads = {r["slot"]: r["load"] for r in entries.groupBy(slot_of(F.col("key"), bits).alias("slot")).agg(F.sum("size").alias("load")).collect()}
    rows, page = [], 0
    for first, slots, pages in split_buckets(loads, bits, room):
        rows.append((first, first + slots - 1, page, pages))
        page += pages
    buckets = entries.sparkSession.createDataFrame(rows, "first long, last long, first_page int, pages int")
    return buckets.select(F.explode(F.sequence("first", "last")).alias("slot"), "first_page", "pages"), bits, page


def equal_texts(docs: DataFrame, room: int = PAGE_BYTES) -> DataFrame:
    """Tell for every document which of the documents with an equal text stays.

    `docs` has doc_id and text; other columns are ignored. Texts are equal if they are the same
    without spaces and the control characters 9 to 13; a null text is an empty one. Of equal texts the
    longest original stays, and of those the one with the smallest doc_id. Returns one row per
    row: doc_id, keep_id, group_size, kept and text_sha256 (of the text without white space).
    A null doc_id stays only where no other text is as long. Rows that share a doc_id and a text
    count as so many documents and are kept or dropped together.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(F.coalesce("text", F.lit(""))).alias("length"), without_space(F.col("text")).alias("body"))
    texts = texts.withColumn("key", F.xxhash64("body"))
    entries = stored(texts.select("doc_id", "key", F.unhex(F.sha2("body", 256)).alias("digest"), (F.octet_length("body") + 16).cast("long").alias("size")), "text-keys")
    slots, bits, pages = directory(entries, room)

    # Each page has a task of its own.
    page = F.col("first_page") + F.pmod(F.hash("doc_id"), F.col("pages"))
    dealt = (texts.withColumn("slot", slot_of(F.col("key"), bits)).join(F.broadcast(slots), "slot")
             .select(page.cast("int").alias("page"), "key", "body", "length", "doc_id").repartitionById(max(1, pages), F.col("page")))
    index = stored(dealt.groupBy("page", "key", "body", "length").agg(F.count("*").alias("copies"), F.min("doc_id").alias("doc_id"))
                   .withColumn("digest", F.unhex(F.sha2("body", 256))), "text-index")

    same_length = index.groupBy("digest", "length").agg(F.sum("copies").alias("copies"), F.min("doc_id").alias("doc_id"))
    groups = same_length.groupBy("digest").agg(F.sum("copies").alias("group_size"), F.max_by("doc_id", "length").alias("keep_id")).where("group_size > 1")
    return _with_groups(entries, stored(groups, "equal-texts"))


def _with_groups(entries: DataFrame, groups: DataFrame) -> DataFrame:
    """Give every row its group. A few groups may hold most rows, and these don't travel to one task."""
    many = F.col("group_size") > entries.count() / FREQUENT
    frequent = groups.where(many).select("digest", F.struct("group_size", "keep_id").alias("held"))
    rows = entries.select("doc_id", "digest").join(F.broadcast(frequent), "digest", "left")
    rest = rows.where("held is null").drop("held").join(groups.where(~many), "digest", "left")
    found = rows.where("held is not null").select("doc_id", "digest", "held.*").unionByName(rest)
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select("doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
                        F.col("doc_id").eqNullSafe(keep).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents with the one that stays of their equal texts."""
    return equal_texts(read_table(spark, folder, "documents"))
