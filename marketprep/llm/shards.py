"""Spread documents over shards of near equal bytes by best-fit-decreasing bin packing.

Documents of equal text stay in one shard. Groups of noticeable size are packed one by one; the many small
ones are first joined by hash into parcels, so the driver packs a bounded number of items at any scale.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARDS = 24
GRAIN = 200  # parcels per shard; a group as large as an average parcel is an item of its own
ROW_BYTES = 8  # what a document takes besides its text
SALTS = 256  # each shard is numbered in so many parts


class Rooms:
    """Open bins in a balanced binary tree over their free room.

    The tree is complete: a node at height h stands for 2**h neighbouring sizes and counts the bins there.
    """

    def __init__(self, largest: int):
        self.height = largest.bit_length()
        self.counts: defaultdict[tuple[int, int], int] = defaultdict(int)
        self.bins: defaultdict[int, list[int]] = defaultdict(list)

    def add(self, room: int, number: int) -> None:
        self.bins[room].append(number)
        for h in range(self.height + 1):
            self.counts[h, room >> h] += 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove the bin with the least room of at least ``size``; None if there is none."""
        h, node = 0, size
        while not self.counts.get((h, node)):
            while node & 1:  # a right child: what follows it lies under another parent
                h, node = h + 1, node >> 1
            if h >= self.height:
                return None
            node += 1
        while h:
            h, node = h - 1, node << 1
            node += not self.counts.get((h, node))
        for up in range(self.height + 1):
            self.counts[up, node >> up] -= 1
        return node, self.bins[node].pop()


def pack_items(sizes: list[int], capacity: int) -> list[int]:
    """The bin of each item: from large to small, each goes where the least room is left over."""
    rooms, bins, opened = Rooms(capacity), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, number = rooms.take(sizes[i]) or (capacity, opened)
        opened += number == opened
        bins[i] = number
        rooms.add(room - sizes[i], number)
    return bins


def fill_shards(sizes: list[int], shards: int) -> list[int]:
    """A shard for each item, none divided, with the least capacity (to one part in 10,000) for which the shards suffice.

    An item larger than an even share of what is left has a shard of its own, and the others are packed into the rest.
    """
    order, left, alone = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)), sum(sizes), 0
    while alone < min(shards - 1, len(sizes)) and sizes[order[alone]] * (shards - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    rest = [sizes[i] for i in order[alone:]]
    low = max([-(-left // (shards - alone)), *rest[:1]])
    high = 2 * low
    while high - low > low // 10_000:
        middle = (low + high) // 2
        if max(pack_items(rest, middle), default=0) < shards - alone:
            high = middle
        else:
            low = middle + 1
    numbers = [*range(alone), *(alone + b for b in pack_items(rest, high))]
    return [number for _, number in sorted(zip(order, numbers))]


def shard_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``size`` (bytes of the text plus 8), ``shard`` and ``slot``, its place there from 0.

    A group of equal texts always lies in one shard, alone there if it is larger than an even share.
    Null texts have no bytes and are a group. Columns with the names of outputs are replaced. An empty
    table stays empty.
    """
    spark = docs.sparkSession
    sized = docs.withColumns({"size": (F.coalesce(F.octet_length(text), F.lit(0)) + ROW_BYTES).cast("long"),
                              "_group": F.xxhash64(text), "_salt": F.xxhash64(key)})
    total = sized.agg(F.sum("size")).first()[0] or 0
    parcel = max(total // (shards * GRAIN), 1)
    groups = sized.groupBy("_group").agg(F.sum("size").alias("bytes")).where(F.col("bytes") >= parcel)
    large = spark.createDataFrame(groups.select("_group").collect(), "_group long")  # at most shards * GRAIN
    items = sized.join(F.broadcast(large.withColumn("_item", F.col("_group").cast("string"))), "_group", "left").withColumn(
        "_item", F.coalesce("_item", F.concat(F.lit("p"), F.pmod("_group", F.lit(shards * GRAIN)).cast("string"))))
    sizes = items.groupBy("_item").agg(F.sum("size").alias("bytes")).orderBy("_item").collect()
    bins = fill_shards([r["bytes"] for r in sizes], shards)
    placed = spark.createDataFrame([(r["_item"], b) for r, b in zip(sizes, bins)], "_item string, shard int")
    out = items.drop("shard").join(F.broadcast(placed), "_item").withColumn("_salt", F.pmod("_salt", F.lit(SALTS)))
    before = Window.partitionBy("shard").orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = out.groupBy("shard", "_salt").count().select("shard", "_salt", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    rank = F.row_number().over(Window.partitionBy("shard", "_salt").orderBy(key, "_group"))
    numbered = out.withColumn("_rank", rank).join(F.broadcast(starts), ["shard", "_salt"])
    kept = [c for c in docs.columns if c.lower() not in ("size", "shard", "slot")]
    return numbered.select(*kept, "size", "shard", (F.col("_start") + F.col("_rank") - 1).cast("long").alias("slot"))
