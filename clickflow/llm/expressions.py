"""Small column expressions that several text operators share."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space; everything else belongs to a word.
SPACE = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the
    body uses it."""
    return F.transform(F.array(value), body)[0]


def free_name(name: str, table: DataFrame) -> str:
    """``name``, made longer until ``table`` has no such column."""
    taken = {c.lower() for c in table.columns}
    while name.lower() in taken:
        name += "_"
    return name


def total(values: Column) -> Column:
    """Sum of an array of longs; 0 for an empty one."""
    return F.aggregate(values, F.lit(0).cast("long"), lambda acc, x: acc + x)


def words(text: Column) -> Column:
    """The words between ASCII white space; none for a null text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE), lambda w: w != "")


def dense(table: DataFrame, size: int, default) -> Column:
    """The table (id, value) as one array of ``size`` elements, with
    ``default`` where an id has no row.  The array is a scalar subquery: Spark
    ships it with the tasks, so ``size`` must be a fixed parameter."""
    spark = table.sparkSession
    full = spark.range(size).join(table, "id", "left").select(
        F.struct("id", F.coalesce("value", F.lit(default)).alias("value")).alias("cell"))
    return full.agg(F.transform(F.array_sort(F.collect_list("cell")),
                                lambda cell: cell["value"])).scalar()


def bit_table(positions: DataFrame, longs: int) -> Column:
    """Bits of a hashed set as one array of ``longs`` 64-bit numbers.
    ``positions`` has the column ``position``, from 0 to 64 * longs - 1."""
    bits = positions.select(
        F.shiftrightunsigned("position", 6).alias("id"),
        F.call_function("shiftleft", F.lit(1).cast("long"),
                        F.col("position").bitwiseAND(63).cast("int")).alias("bit"))
    return dense(bits.groupBy("id").agg(F.bit_or("bit").alias("value")), longs, 0)


def probes(key: Column, longs: int, count: int = 2) -> list[Column]:
    """Bit positions of a hashed key, from separate parts of the hash.
    ``longs`` is a power of two; all parts together fit into 64 bits."""
    width = (64 * longs).bit_length() - 1
    return [F.shiftrightunsigned(key, k * width).bitwiseAND(64 * longs - 1)
            for k in range(count)]


def holds(bits: Column, key: Column, longs: int, count: int = 2) -> Column:
    """Whether all bits of a hashed key are set."""
    found = F.lit(True)
    for p in probes(key, longs, count):
        word = F.get(bits, F.shiftrightunsigned(p, 6).cast("int"))
        found = found & (F.getbit(word, p.bitwiseAND(63).cast("int")) == 1)
    return found
