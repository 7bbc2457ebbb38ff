"""A seeded two-pass external shuffle into shards, using only built-in Spark functions.

The first pass assigns rows to buckets by a seeded hash, and the second applies a Fisher-Yates shuffle to each bucket.
The concatenated buckets form a uniform random permutation of the table, which is split into shards of equal length.
Rows cross the network only once.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    get,
    least,
    lit,
    log2,
    octet_length,
    pmod,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from treadline.llm.relations import store

BUCKET_BYTES = 16 << 20
BUCKET_ROWS = 1 << 16
ROW_OVERHEAD_BYTES = 16

_DUPLICATES_PER_BUCKET = 1024
_REPEATED_ROWS = 100_000
_BUCKETS_PER_RANGE = 4096


def row_size(text: str) -> Column:
    """Estimate row size as the text's UTF-8 byte length (0 for null) plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + ROW_OVERHEAD_BYTES


def swap_index(seed: int, bucket: Column, step: Column) -> Column:
    """Return the index to swap with position `step` in a bucket's shuffle, drawn uniformly from [0, `step`]."""
    return pmod(xxhash64(lit(seed), bucket, step), step + 1)


def fisher_yates(buckets: DataFrame, seed: int) -> DataFrame:
    """Add `places` to (`bucket`, `count`) rows: the positions of the `count` items after a Fisher-Yates shuffle.

    The shuffle swaps positions `i` and `swap_index(i)` for increasing `i`. Spark arrays are immutable, so the swaps
    are traced rather than applied. Step `i` has two moves: move `2i + 1` writes item `i` to the swap index, and move
    `2i` writes the displaced item to position `i`. An item stays in place until the next move to its position, then
    follows that step's even-numbered move. Pointer doubling resolves each chain to its final move.
    """
    count = col("count")
    num_moves = 2 * count

    def get_destination(move: Column) -> Column:
        step = shiftright(move, 1)
        return when(move % 2 == 0, step).otherwise(
            swap_index(seed, col("bucket"), step)
        )

    def pack(high: Column, low: Column) -> Column:
        return shiftleft(high, 32) + low

    def unpack_low(packed: Column) -> Column:
        return packed.bitwiseAND((1 << 32) - 1)

    def link_next_move(entry: Column, index: Column) -> Column:
        next_entry = get("visits", index + 1)
        is_displaced = shiftright(next_entry, 32) == shiftright(entry, 32)
        next_move = when(is_displaced, unpack_low(next_entry).bitwiseAND(-2)).otherwise(
            unpack_low(entry)
        )
        return pack(unpack_low(entry), next_move)

    def double_pointers(pointers: Column, _: Column) -> Column:
        return transform(pointers, lambda pointer: get(pointers, pointer.cast("int")))

    moves = sequence(lit(0), num_moves - 1)
    sorted_moves = sort_array(
        transform(moves, lambda move: pack(get_destination(move), move))
    )
    pointers = transform(sort_array(transform("visits", link_next_move)), unpack_low)
    positions = aggregate(
        sequence(lit(1), ceil(log2(num_moves))),
        pointers.cast("array<long>"),
        double_pointers,
        lambda final_moves: transform(
            F.filter(final_moves, lambda _, move: move % 2 == 1), get_destination
        ),
    )
    return (
        buckets.withColumn("visits", sorted_moves)
        .withColumn("places", positions)
        .drop("visits")
    )


def _with_offsets(buckets: DataFrame) -> DataFrame:
    """Add `offset`, the row count of all preceding buckets, using prefix sums within and across bucket ranges."""
    with_range = buckets.withColumn("range", floor(col("bucket") / _BUCKETS_PER_RANGE))
    totals = with_range.groupBy("range").agg(F.sum("count").alias("total"))
    offsets = totals.select(
        "range",
        (F.sum("total").over(Window.orderBy("range")) - col("total")).alias("before"),
    )
    local_offset = F.sum("count").over(
        Window.partitionBy("range").orderBy("bucket")
    ) - col("count")
    return with_range.join(offsets, "range").select(
        "bucket", "count", (col("before") + local_offset).alias("offset")
    )


def _salt_duplicates(rows: DataFrame, hot_keys: DataFrame) -> DataFrame:
    """Give each copy of a heavily duplicated row its own key to avoid bucket skew."""
    hot_keys = broadcast(hot_keys)
    copy_counts = rows.join(hot_keys, "key", "left_semi").groupBy("key", "row").count()
    batch_starts = sequence(lit(0), col("count") - 1, lit(_DUPLICATES_PER_BUCKET))
    batches = copy_counts.withColumn("first", explode(batch_starts)).repartition(
        "key", "first"
    )
    copy_ids = sequence(
        "first", least(col("first") + _DUPLICATES_PER_BUCKET, "count") - 1
    )
    salted = batches.withColumn("copy", explode(copy_ids)).select(
        xxhash64("key", "copy").alias("key"), "row"
    )
    return rows.join(hot_keys, "key", "left_anti").unionByName(salted)


def shuffle_into_shards(
    df: DataFrame,
    num_shards: int,
    seed: int = 42,
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each row a `shard` and a consecutive, zero-based `slot` in it. Shard sizes differ by at most one row.

    The result depends on the rows and the seed, not on input order or partitioning. Nulls are hashed like any other
    value, and duplicate rows each get their own slot. If there are fewer rows than shards, some shards are empty.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    packed = df.select(struct("*").alias("row"))
    values = [col("row")[name].cast("string") for name in df.columns]
    rows = packed.select(xxhash64(lit(seed), *values).alias("key"), "row")

    stats = store(
        rows.groupBy("key").agg(
            F.count("*").alias("count"), F.sum(row_size(f"row.{text}")).alias("bytes")
        )
    )
    num_rows, num_bytes, max_copies = (
        n or 0
        for n in stats.agg(F.sum("count"), F.sum("bytes"), F.max("count")).first()
    )
    if max_copies > _DUPLICATES_PER_BUCKET:
        hot_keys = stats.filter(col("count") > _DUPLICATES_PER_BUCKET).orderBy(
            desc("count"), "key"
        )
        rows = _salt_duplicates(rows, hot_keys.limit(_REPEATED_ROWS).select("key"))
        stats = rows.select("key", lit(1).alias("count"))

    num_buckets = max(
        num_shards,
        math.ceil(num_bytes / bucket_bytes),
        math.ceil(num_rows / BUCKET_ROWS),
    )
    bucket = pmod("key", lit(num_buckets)).alias("bucket")
    buckets = _with_offsets(stats.groupBy(bucket).agg(F.sum("count").alias("count")))
    permutations = fisher_yates(buckets.repartition("bucket"), seed).hint("merge")

    row_index = row_number().over(Window.partitionBy("bucket").orderBy("key")) - 1
    joined = (
        rows.select(bucket, "key", "row")
        .withColumn("item", row_index)
        .join(permutations, "bucket")
    )
    position = col("offset") + get("places", "item")
    shard_id = call_function("div", position * num_shards, lit(num_rows))
    shard_start = call_function(
        "div", shard_id * num_rows + num_shards - 1, lit(num_shards)
    )
    row = (
        col("row")
        .withField("shard", shard_id.cast("int"))
        .withField("slot", position - shard_start)
    )
    return joined.select(row.alias("row")).select("row.*")


def write_shards(
    df: DataFrame,
    path: str,
    num_shards: int,
    seed: int = 42,
    text: str = "text",
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Write shuffled rows to a new directory, one Parquet partition per shard in slot order, and read them back."""
    shuffled = shuffle_into_shards(df, num_shards, seed, text, bucket_bytes)
    shuffled.sortWithinPartitions("shard", "slot").write.parquet(
        path, partitionBy="shard", compression="zstd"
    )
    return df.sparkSession.read.schema(shuffled.schema).parquet(path)
