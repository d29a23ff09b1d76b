"""All of a city's enabled sources side by side, with no limit and no source left out for a failure."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    floor,
    least,
    lit,
    map_from_entries,
    map_keys,
    pmod,
    product,
    sequence,
    sort_array,
    struct,
    try_element_at,
    xxhash64,
)

from gigboard.functions.cells import nth_combination, pad_columns
from gigboard.operators.grid import (
    CELL_KEY,
    SLOT_KEY,
    cell_aggregates,
    assign_column_numbers,
    upcoming_filter,
)
from gigboard.operators.runs import enabled, filter_valid_listings
from gigboard.workspace import stage, task_count


def outer_align(
    listings: DataFrame, sources: DataFrame, chunk_size: int = 1_000
) -> DataFrame:
    """Every combination of every slot's good listings, with a cell for each enabled source of the city.

    A cell with more than `chunk_size` listings is cut into chunks and its slot into one block per combination
    of chunks, so no task gathers a whole hot cell. Blocks are then dealt out in ranges of `chunk_size` rows,
    so no task expands a whole large product either. Copies of a listing share a chunk and go when it is gathered.
    """
    columns = _number_registry_columns(sources)
    shows = filter_valid_listings(listings).select(
        *CELL_KEY, "title", "snapshot_id", "pos"
    )
    block = [*SLOT_KEY, "n_columns", "n_hot", "block"]
    cells = (
        _assign_blocks(
            shows.join(columns, "source"),
            _find_skewed_slots(filter_valid_listings(listings), columns, chunk_size),
        )
        .groupBy(*block, "column_no", "is_hot")
        .agg(
            sort_array(
                collect_set(struct("title", "snapshot_id", "pos"))["title"]
            ).alias("listed")
        )
    )
    size = product(array_size("listed")).cast("long").alias("size")
    # A chunk that happens to be empty has no combinations; it is not a club without a show.
    blocks = (
        cells.groupBy(*block)
        .agg(
            *cell_aggregates(col("listed").alias("titles")),
            size,
            count_if("is_hot").alias("n_chunks"),
        )
        .filter("n_chunks = n_hot")
        .withColumn(
            "first", explode(sequence(lit(0), col("size") - 1, lit(chunk_size)))
        )
    )
    is_large = col("size") > chunk_size
    blocks = blocks.filter(~is_large).union(
        blocks.filter(is_large).repartition(*SLOT_KEY, "block", "first")
    )
    numbers = sequence("first", least(col("first") + chunk_size, "size") - 1)
    filled = concat("single", nth_combination(col("clashing"), col("number")))
    return blocks.withColumn("number", explode(numbers)).select(
        *SLOT_KEY, pad_columns(filled, col("n_columns")).alias("cells")
    )


def venue_pivot(
    listings: DataFrame,
    sources: DataFrame,
    separator: str = " / ",
    n_tasks: int | None = None,
) -> DataFrame:
    """One row per upcoming slot, in which a club's clashing titles share a cell.

    Listings only stream past the registry. Cells and slots are gathered in `n_tasks`, by default their `task_count`.
    """
    cells = (
        upcoming_filter(filter_valid_listings(listings))
        .select(*CELL_KEY, "title")
        .join(_number_registry_columns(sources).hint("shuffle_hash"), "source")
        .repartition(n_tasks or task_count(listings), *SLOT_KEY)
        .groupBy(*SLOT_KEY, "n_columns", "column_no")
        .agg(array_join(sort_array(collect_set("title")), separator).alias("title"))
    )
    slots = cells.groupBy(*SLOT_KEY, "n_columns")
    return slots.agg(collect_list(struct("column_no", "title")).alias("filled")).select(
        *SLOT_KEY,
        pad_columns(col("filled"), col("n_columns")).alias("cells"),
        array_size("filled").alias("n_venues"),
    )


def build_city_table(
    aligned: DataFrame, sources: DataFrame, city: str, max_columns: int = 1_000
) -> DataFrame:
    """One city's rows of `outer_align` or `venue_pivot`, with a column named after each venue."""
    members = enabled(sources).filter(col("city") == city).orderBy("ordinal", "source")
    venues = [row.venue for row in members.limit(max_columns + 1).collect()]
    if len(venues) > max_columns:
        raise ValueError(
            f"{city} has over {max_columns} venues. Use the cells array, or raise max_columns."
        )
    keys = ["as_of", "date", "start_time"]
    cells = [col("cells")[position] for position in range(len(venues))]
    return (
        aligned.filter(col("city") == city).select(*keys, *cells).toDF(*keys, *venues)
    )


def _number_registry_columns(sources: DataFrame) -> DataFrame:
    n_columns = (
        count("*").over(Window.partitionBy("city")).cast("int").alias("n_columns")
    )
    return assign_column_numbers(enabled(sources), ["city"]).select(
        "source", "city", "column_no", n_columns
    )


def _find_skewed_slots(
    good: DataFrame, columns: DataFrame, chunk_size: int
) -> DataFrame:
    """The slots with oversized cells: for each such column, its number of chunks and their stride.

    They are few, and usually none. Stored, they have a known size, and joining them needs no shuffle.
    """
    counts = (
        good.groupBy(*CELL_KEY)
        .count()
        .filter(col("count") > chunk_size)
        .join(columns, "source")
    )
    earlier = (
        Window.partitionBy(*SLOT_KEY)
        .orderBy("column_no")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slots = (
        counts.withColumn("n_chunks", ceil(col("count") / chunk_size))
        .withColumn(
            "stride", coalesce(product("n_chunks").over(earlier), lit(1)).cast("long")
        )
        .groupBy(*SLOT_KEY)
        .agg(
            map_from_entries(
                collect_list(struct("column_no", struct("n_chunks", "stride")))
            ).alias("hot"),
            product("n_chunks").cast("long").alias("n_blocks"),
        )
    )
    return stage(slots, "hot-slots")


def _assign_blocks(shows: DataFrame, hot_slots: DataFrame) -> DataFrame:
    """Repeat each listing for every `block` of its slot that holds its chunk. Ordinary slots have one block."""
    own = try_element_at("hot", "column_no")
    n_blocks, n_chunks, stride = (
        coalesce(value, lit(1))
        for value in ("n_blocks", own["n_chunks"], own["stride"])
    )
    # A block's number has one digit per hot column. The listing fixes its own digit; `others` counts through the rest.
    chunk = pmod(xxhash64("snapshot_id", "pos"), n_chunks)
    others = col("others")
    block = (floor(others / stride) * n_chunks + chunk) * stride + others % stride
    repeated = shows.join(hot_slots, SLOT_KEY, "left").withColumn(
        "others", explode(sequence(lit(0), floor(n_blocks / n_chunks) - 1))
    )
    return repeated.select(
        *shows.columns,
        block.alias("block"),
        own.isNotNull().alias("is_hot"),
        coalesce(array_size(map_keys("hot")), lit(0)).alias("n_hot"),
    )
