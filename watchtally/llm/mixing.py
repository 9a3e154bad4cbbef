"""Resample sources to target weights by entropy balancing (Hainmueller, 2012). All rows are processed in the JVM.

Each document gets a sampling rate between 0 and ``max_epochs``. The rates minimize relative entropy to the
baseline of sampling each document once, subject to constraints on the sampled word counts. They have the form
``min(max_epochs, exp(tilt * size))``, with one tilt per constraint, found by minimizing a convex dual.

Each constraint covers a *cell* (stratum) of documents. Reweighting long documents meets a word target at the lowest
entropy cost, so downsampling a source as a single cell retains mostly its shortest documents. To avoid this bias,
each source can be stratified into size buckets bounded by consecutive powers of two.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    exp,
    explode,
    greatest,
    least,
    length,
    lit,
    ln,
    monotonically_increasing_id,
    rint,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from watchtally.distributed.expansion import repeat_rows
from watchtally.distributed.joins import lookup_join
from watchtally.distributed.ordered import with_running_totals
from watchtally.functions.numbers import zero_if_null
from watchtally.llm.documents import document_key, word_count
from watchtally.sources.workspace import restage, stage

_CELL_COLUMNS = ["source", "band"]
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6
_RATE_BITS = 24


class Corpus:
    """Document sizes, computed in one pass and reusable across mix plans.

    Size is measured in words, and null text has size 0. A null source is treated as a regular source.
    """

    def __init__(self, documents: DataFrame):
        key = document_key(documents, "source").alias("key")
        size = word_count("text").alias("size")
        row_id = monotonically_increasing_id().alias("row")
        self._sizes = stage(documents.select(key, "source", size, row_id), "sizes")
        # Documents with the same source and size share a rate, so the solver only needs a histogram.
        self._histogram = stage(
            self._sizes.groupBy("source", "size").count(), "size-histogram"
        )

    def source_sizes(self) -> DataFrame:
        """Return the total word count of each ``source`` as ``source_size``."""
        return self._histogram.groupBy("source").agg(
            F.sum(col("size") * col("count")).alias("source_size")
        )

    def plan_mix(
        self,
        weights: DataFrame,
        budget: float = 1.0,
        max_epochs: int = 3,
        seed: int = 0,
        keep_lengths: bool = False,
    ) -> DataFrame:
        """Compute how many copies of each row to include in the mix.

        ``weights`` has ``source`` and ``weight`` columns. Sources without a positive weight are excluded.
        A total of ``budget`` times the corpus word count is allocated to sources by weight. Each target is capped
        at ``max_epochs`` times the source size, and the excess is redistributed to sources with spare capacity.
        With ``keep_lengths``, each size bucket keeps its share of the source's words; otherwise a source is one cell.

        Returns one row per input row, including duplicates: ``key``, ``doc_id``, ``source``, ``size``,
        ``source_size``, the source's ``target``, the row's ``rate`` and ``copies`` (the rate rounded up or down).
        A source's sampled word count differs from its target by at most about half of its longest document.
        Rows with no words get zero copies. The plan is deterministic for a given seed regardless of
        partitioning, and an empty corpus produces an empty plan.
        """
        if budget < 0 or max_epochs < 1 or max_epochs % 1:
            raise ValueError(
                "The budget cannot be negative, and max_epochs must be a whole number from 1"
            )
        size_bucket = length(F.bin("size")) if keep_lengths else lit(0)
        histogram, sizes = (
            df.withColumn("band", size_bucket) for df in (self._histogram, self._sizes)
        )
        cells = _compute_cell_targets(
            histogram,
            _with_source_targets(self.source_sizes(), weights, budget, max_epochs),
        )
        tilts = _solve_tilts(histogram, cells, max_epochs)
        is_eligible = (col("size") > 0) & (col("target") > 0)
        joined = lookup_join(
            sizes,
            tilts.select(*_CELL_COLUMNS, "source_size", "target", "tilt"),
            _CELL_COLUMNS,
        )
        plan = _with_copy_counts(
            joined.withColumn(
                "rate", when(is_eligible, _sampling_rate(max_epochs)).otherwise(0.0)
            ),
            seed,
        )
        return plan.select(
            "key",
            "key.doc_id",
            "source",
            "size",
            "source_size",
            "target",
            "rate",
            "copies",
        )


def apply_mix_plan(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each document, with all its columns, according to the copy counts in ``plan``.

    Rows are deduplicated on id, text and source before the shuffle, and the remaining row gets their combined
    copy count. That count can be large, so only the copies of these rows are repartitioned.
    """
    selected = plan.filter(col("copies") > 0)
    copy_counts = selected.groupBy("key").agg(
        F.sum("copies").alias("copies"), count("*").alias("n")
    )
    keyed_records = documents.select(
        document_key(documents, "source").alias("key"), struct("*").alias("record")
    )
    sampled = keyed_records.dropDuplicates(["key"]).join(
        stage(copy_counts, "copies"), "key"
    )
    local_copies = sampled.filter(col("n") == 1).select(
        "record", explode(sequence(lit(1), "copies"))
    )
    repartitioned_copies = repeat_rows(
        sampled.filter(col("n") > 1), col("copies"), "copy", spread_by=["key"]
    )
    return (
        local_copies.select("record")
        .union(repartitioned_copies.select("record"))
        .select("record.*")
    )


def _with_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: float, max_epochs: int
) -> DataFrame:
    """Add each source's ``target`` by water-filling: raise words per unit weight until no more sources saturate."""
    positive_weights = (
        weights.filter(col("weight") > 0)
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = stage(
        lookup_join(source_sizes, positive_weights, "source", "left").fillna(
            {"weight": 0.0}
        ),
        "sources",
    )
    weight = col("weight")
    capacity = col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = (weight > 0) & (weight * level >= capacity)
        remaining_budget = F.sum("source_size") * float(budget) - F.sum(
            when(is_capped, capacity).otherwise(0.0)
        )
        next_level = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.select(
                "source", "source_size", least(weight * level, capacity).alias("target")
            )
        level = next_level


def _compute_cell_targets(histogram: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each cell's word count (``available``) and proportional share of the source target (``wanted``)."""
    cells = histogram.groupBy(*_CELL_COLUMNS).agg(
        F.sum(col("size") * col("count")).alias("available")
    )
    epochs = zero_if_null(try_divide("target", "source_size"))
    return lookup_join(cells, targets, "source").withColumn(
        "wanted", epochs * col("available")
    )


def _sampling_rate(max_epochs: int) -> Column:
    return least(exp(col("tilt") * col("size")), lit(float(max_epochs)))


def _solve_tilts(histogram: DataFrame, cells: DataFrame, max_epochs: int) -> DataFrame:
    """Add each cell's ``tilt``, solving the dual for all cells at once with Newton's method.

    The gradient is the expected word count minus the target. Each document belongs to one cell, so the
    Hessian is diagonal and a single aggregation computes both. ``low`` and ``high`` bracket the solution.
    """
    epochs = try_divide("wanted", "available")
    saturating_tilt = lit(math.log(max_epochs))
    initial_values = {
        "tilt": when(epochs >= max_epochs, saturating_tilt).otherwise(0.0),
        "low": least(ln(epochs), lit(0.0)) - 1,
        "high": saturating_tilt,
    }
    state = stage(cells.withColumns(initial_values), "tilts")
    for _ in range(_MAX_NEWTON_STEPS):
        state = restage(
            state, _newton_step(histogram, state.drop("is_solved"), max_epochs), "tilts"
        )
        if state.agg(count_if(~col("is_solved"))).first()[0] == 0:
            return state
    raise RuntimeError(f"The tilts have not settled after {_MAX_NEWTON_STEPS} steps")


def _newton_step(histogram: DataFrame, state: DataFrame, max_epochs: int) -> DataFrame:
    rate = _sampling_rate(max_epochs)
    expected_words = rate * col("size") * col("count")
    cell_totals = (
        lookup_join(histogram, state, _CELL_COLUMNS)
        .groupBy(*state.columns)
        .agg(
            _exact_sum(expected_words).alias("words"),
            _exact_sum(when(rate < max_epochs, expected_words * col("size"))).alias(
                "hessian"
            ),
        )
    )

    tilt = col("tilt")
    words = col("words")
    target = col("wanted")
    capacity = col("available") * float(max_epochs)
    # The word count saturates near 0 and near capacity. Its log-odds do not, so they converge in fewer steps.
    logits = [
        ln(try_divide(n_words, capacity - n_words)) for n_words in (words, target)
    ]
    proposal = tilt - try_divide(
        (logits[0] - logits[1]) * words * (capacity - words), col("hessian") * capacity
    )
    low = when(words < target, tilt).otherwise(col("low"))
    high = when(words > target, tilt).otherwise(col("high"))
    converged = (target == 0) | (
        F.abs(words - target) <= greatest(target * _TOLERANCE, lit(0.01))
    )
    next_tilt = (
        when(converged, tilt)
        .when((low < proposal) & (proposal < high), proposal)
        .otherwise((low + high) / 2)
    )
    updates = {"tilt": next_tilt, "low": low, "high": high, "is_solved": converged}
    return cell_totals.withColumns(updates).drop("words", "hessian")


def _exact_sum(column: Column) -> Column:
    """Sum as decimals so that the result does not depend on task completion order."""
    return F.sum(column.cast("decimal(38, 9)")).cast("double")


def _with_copy_counts(rates: DataFrame, seed: int) -> DataFrame:
    """Add ``copies`` by systematic rounding: one copy per increment of the source's rounded cumulative rate.

    The cumulative error stays within half a copy. Documents are sorted by descending size, so rounding one up
    is offset by rounding down another of similar size, and the word count errors cancel as well.
    """
    hashed = rates.drop("band", "tilt").withColumn("ticket", xxhash64("key", lit(seed)))
    sort_keys = [desc("size"), "ticket", "row"]
    # Range partitioning splits large sources. The boundaries are sampled, so materialize the partition ids.
    partitioned = stage(
        hashed.repartitionByRange("source", *sort_keys).withColumn(
            "range", spark_partition_id()
        ),
        "rates",
    )
    scaled_rate = rint(col("rate") * 2**_RATE_BITS).cast("long")
    running_totals = with_running_totals(
        partitioned, ["source"], sort_keys, col("range"), units=scaled_rate
    )
    cumulative_rate = col("units") + 2 ** (_RATE_BITS - 1)
    copies = shiftright(cumulative_rate, _RATE_BITS) - shiftright(
        cumulative_rate - scaled_rate, _RATE_BITS
    )
    rounded = running_totals.select(
        *partitioned.columns, copies.cast("int").alias("copies")
    )
    return _settle(restage(partitioned, rounded, "copies"), sort_keys)


def _settle(rounded: DataFrame, sort_keys: list[Column | str]) -> DataFrame:
    """Reduce each source's residual word count error by reversing the rounding of its shortest documents."""
    size = col("size")
    rate = col("rate")
    copies = col("copies")
    addable, removable = (
        when(is_rounded, size).otherwise(0)
        for is_rounded in (copies < rate, copies > rate)
    )
    running_totals = with_running_totals(
        rounded,
        ["source"],
        sort_keys,
        col("range"),
        taken=size * copies,
        addable=addable,
        removable=removable,
    )

    def should_adjust(total_name: str, row_words: Column, gap: Column) -> Column:
        shorter_rows_total = col(f"{total_name}_overall") - col(total_name)
        return ((row_words > 0) & (shorter_rows_total + row_words / 2 < gap)).cast(
            "int"
        )

    shortfall = col("target") - col("taken_overall")
    adjustment = should_adjust("addable", addable, shortfall) - should_adjust(
        "removable", removable, -shortfall
    )
    return running_totals.withColumn("copies", copies + adjustment)
