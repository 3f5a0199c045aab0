"""Deal documents over shards by a hierarchical weighted hash tree.

Shards stand in racks and racks in regions. A document draws a number for each
region from a hash of its id and the region's name, scaled by the region's
weight (the sum of its shards' weights); the lowest draw wins, and the same is
done among the racks of that region and then among the shards of that rack.
Draws of other nodes never change, so a new weight moves documents only into
or out of the subtrees on that shard's path. A shard that opens a region of
its own takes documents only into itself.
"""

from __future__ import annotations

from collections import defaultdict
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.running import slices_for
from tidewater.llm.text import fresh_name


class Shard(NamedTuple):
    number: int
    region: str
    rack: str
    weight: float = 1.0


def layout(shards: int, regions: int = 2, racks: int = 3, base: int = 24) -> list[Shard]:
    """``base`` shards spread evenly over regions and racks; each further shard has a region of its own."""
    even = [Shard(n, f"region{n % regions}", f"rack{n // regions % racks}") for n in range(min(shards, base))]
    return even + [Shard(n, f"added{n}", "rack0") for n in range(base, shards)]


def shard_of(key: str | Column, shards: list[Shard]) -> Column:
    """The shard number for a key; all null keys go to one shard."""
    key = F.col(key) if isinstance(key, str) else key
    tree: dict[str, dict[str, list[Shard]]] = defaultdict(lambda: defaultdict(list))
    for shard in shards:
        tree[shard.region][shard.rack].append(shard)

    def node(name: str, members: list[Shard]) -> Column:
        return F.struct(F.lit(name).alias("name"), F.lit(float(sum(s.weight for s in members))).alias("weight"))

    regions = F.array(*(node(r, [s for k in racks.values() for s in k]) for r, racks in tree.items()))
    racks = F.array(*(F.array(*(node(f"{r}/{k}", members) for k, members in racks.items())) for r, racks in tree.items()))
    leaves = F.array(*(F.array(*(F.array(*(node(f"{r}/{k}/{s.number}", [s]) for s in members)) for k, members in racks.items()))
                       for r, racks in tree.items()))
    numbers = F.array(*(F.array(*(F.array(*(F.lit(s.number) for s in members)) for members in racks.values())) for racks in tree.values()))

    def drawn(children: Column) -> Column:
        """Position of the child with the lowest draw: child i wins as often as its weight asks for."""
        uniform = lambda c: (F.shiftrightunsigned(F.xxhash64(key, c["name"]), 12) + 0.5) / float(1 << 52)
        draws = F.transform(children, lambda c, i: F.struct((-F.log(uniform(c)) / c["weight"]).alias("draw"), i.alias("child")))
        return F.array_min(draws)["child"]

    place = F.transform(F.array(drawn(regions)), lambda r: F.struct(r.alias("r"), drawn(racks[r]).alias("k")))[0]
    return F.transform(F.array(place), lambda p: numbers[p["r"]][p["k"]][drawn(leaves[p["r"]][p["k"]])])[0]


def with_slots(df: DataFrame, shard: str, order: list[str], *, rows: int, out: str = "slot") -> DataFrame:
    """Add each row's position in its shard, gapless from 0.

    Within a shard, rows are dealt by a hash of ``order`` into slices that are
    numbered one after another, so a shard of any size is spread over many
    tasks. Rows equal in ``order`` are interchangeable.
    """
    part, count, start = (fresh_name(df, n) for n in ("_part", "_count", "_start"))
    cut = df.drop(out).withColumn(part, F.pmod(F.xxhash64(*order), F.lit(slices_for(rows))))
    counts = cut.groupBy(shard, part).agg(F.count("*").alias(count))
    before = Window.partitionBy(shard).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(shard, part, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(start))
    own = F.row_number().over(Window.partitionBy(shard, part).orderBy(*order)) - 1
    return cut.withColumn(out, own).join(starts, [shard, part]).withColumn(out, (F.col(out) + F.col(start)).cast("long")).drop(part, start)


def sharded(docs: DataFrame, shards: list[Shard], *, doc_id: str = "doc_id", out: str = "shard") -> DataFrame:
    """Add the shard of each document; the id alone decides, so copies of a row stay together."""
    return docs.withColumn(out, shard_of(doc_id, shards))
