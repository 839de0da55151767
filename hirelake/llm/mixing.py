"""Mix sources to target weights using hash-based document sampling.

A source's target is met by full passes over it, plus the documents whose hash is below a
threshold. The threshold comes from a histogram of sizes by source and hash bucket, in which only
the boundary bucket is refined. Documents are never sorted, and only four narrow columns are
materialized between steps. Sources are stored as table rows, so their number is not limited.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    inline,
    lead,
    least,
    lit,
    nanvl,
    regexp_count,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from hirelake.llm.documents import text_or_empty, nest_row
from hirelake.operators.joins import Lookup, lookup
from hirelake.operators.ordering import number_rows
from hirelake.sources.scratch import materialize

_SAMPLING_HASH_BITS = 60
_BUCKET_BITS = 10


def word_count(text: Column | str = "text") -> Column:
    """Count words delimited by ASCII whitespace. Returns 0 for null."""
    return regexp_count(text_or_empty(text), lit(r"[^\x20\x09-\x0D]+")).cast("bigint")


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign a ``weight`` per ``source`` round-robin from ``cycle`` (code-point order, null last)."""
    sources = number_rows(
        documents.select("source").distinct(), [asc_nulls_last("source")]
    )
    weights = array(*[lit(float(weight)) for weight in cycle])
    weight_index = ((col("n") - 1) % len(cycle)).cast("int")
    return sources.select("source", get(weights, weight_index).alias("weight"))


@dataclass(frozen=True)
class Mix:
    """Sampling plan that sets the number of copies of each document, for one or more budgets.

    ``plan`` has one row per ``source`` and ``budget``, with ``source_size``, ``target``, the number
    of full ``passes`` and the hash ``threshold`` for one extra copy. Thresholds are nested: the
    sample for a smaller budget is a subset of the sample for a larger one.
    """

    plan: DataFrame
    budgets: tuple[float, ...]
    seed: int
    _lots: DataFrame

    @classmethod
    def of(
        cls,
        documents: DataFrame,
        weights: DataFrame,
        *,
        size: Column | None = None,
        budgets: Sequence[float] = (1.0,),
        max_passes: int = 3,
        seed: int = 0,
    ) -> "Mix":
        """Allocate each budget, a multiple of the total ``size``, across sources by weight.

        Sizes default to word counts. Targets are capped at ``max_passes`` times the source size,
        and the excess is redistributed by weight. Each source's sample is within half a document of
        its target, where exact duplicate rows count as one document and are sampled together.

        Null is a valid source. Sources without a positive weight get no allocation, and weights for
        the same source are summed. Documents with a null size count as 0 and are sampled as usual.
        """
        size = word_count() if size is None else greatest(size.cast("bigint"), lit(0))
        doc_hashes = documents.select(
            "doc_id", "source", _sampling_hash(seed).alias("lot"), size.alias("size")
        )
        doc_hashes = materialize(doc_hashes, "lots")
        weight = F.sum(nanvl(col("weight").cast("double"), lit(0.0))).alias("weight")
        weight_sums = weights.groupBy("source").agg(weight)
        totals = doc_hashes.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = totals.join(
            weight_sums, totals.source.eqNullSafe(weight_sums.source), "left"
        ).select(
            totals.source, "source_size", greatest("weight", lit(0.0)).alias("weight")
        )
        budgets = tuple(dict.fromkeys(map(float, budgets)))
        targets = _compute_targets(materialize(sources, "sources"), budgets, max_passes)
        return cls(_with_thresholds(targets, doc_hashes), budgets, seed, doc_hashes)

    def ledger(self, budget: float | None = None) -> DataFrame:
        """Return doc_id, source, size, lot (hash), source_size, target and copies per planned row.

        Defaults to the first budget. Does not re-read the document text.
        """
        planned = self._with_copies(self._lots, budget)
        return planned.select(
            "doc_id", "source", "size", "lot", "source_size", "target", "copies"
        )

    def apply(self, documents: DataFrame, budget: float | None = None) -> DataFrame:
        """Return each row unchanged, once per planned copy. Sources not in the plan are dropped."""
        rows = nest_row(documents, source=col("source"), lot=_sampling_hash(self.seed))
        repeats = explode(array_repeat(lit(0), col("copies")))
        return self._with_copies(rows, budget).select("row", repeats).select("row.*")

    def _with_copies(self, rows: DataFrame, budget: float | None) -> DataFrame:
        budget = self.budgets[0] if budget is None else budget
        if budget not in self.budgets:
            raise ValueError(
                f"the mix was planned for the budgets {self.budgets}, not {budget}"
            )
        plan = self.plan.filter(col("budget") == budget)
        copies = col("passes") + (col("lot") < col("threshold")).cast("int")
        planned = Lookup(self._lots, plan, "source").join(rows, plan, null_safe=True)
        return planned.withColumn("copies", copies)


def _sampling_hash(seed: int) -> Column:
    """Hash uniformly to [0, 2**_SAMPLING_HASH_BITS). Text disambiguates null or duplicate ids."""
    return shiftrightunsigned(
        xxhash64(lit(seed), "doc_id", text_or_empty()), 64 - _SAMPLING_HASH_BITS
    )


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    cap = (col("source_size") * max_passes).cast("double")

    def allocate(budget: float) -> Column:
        """Increase the allocation per unit of weight until no more sources reach their cap."""
        unit_share, prev_uncapped = 0.0, None
        while True:
            is_uncapped = (col("weight") > 0) & (col("weight") * unit_share < cap)
            num_uncapped, uncapped_weight, capped_size, total_size = sources.agg(
                count_if(is_uncapped),
                F.sum(when(is_uncapped, col("weight"))),
                F.sum(when(~is_uncapped & (col("weight") > 0), cap).otherwise(0.0)),
                F.sum("source_size"),
            ).first()
            if num_uncapped in (0, prev_uncapped):
                return least(col("weight") * unit_share, cap)
            unit_share = max(
                unit_share, (budget * total_size - capped_size) / uncapped_weight
            )
            prev_uncapped = num_uncapped

    targets = [
        struct(lit(b).alias("budget"), allocate(b).alias("target")) for b in budgets
    ]
    return sources.select("source", "source_size", inline(array(*targets)))


def _with_thresholds(targets: DataFrame, doc_hashes: DataFrame) -> DataFrame:
    """Refine each hash threshold, high bits first, until none of its target is ``missing``."""
    passes = coalesce(floor(try_divide("target", "source_size")), lit(0))
    plan = targets.withColumns(
        {
            "passes": passes.cast("int"),
            "missing": col("target") - passes * col("source_size"),
            "threshold": lit(0).cast("bigint"),
        }
    )
    for remaining_bits in range(_SAMPLING_HASH_BITS, 0, -_BUCKET_BITS):
        unresolved = plan.filter(col("missing") > 0)
        if unresolved.isEmpty():
            break
        refined = _refine_thresholds(unresolved, doc_hashes, remaining_bits)
        plan = materialize(plan.filter(col("missing") <= 0).unionByName(refined), "mix")
    return plan.drop("missing")


def _refine_thresholds(
    plan: DataFrame, doc_hashes: DataFrame, remaining_bits: int
) -> DataFrame:
    """Narrow each threshold, whose low ``remaining_bits`` are unknown, to its boundary bucket."""
    bucket_shift = remaining_bits - _BUCKET_BITS
    matched = lookup(
        doc_hashes.withColumn("prefix", shiftright("lot", remaining_bits)),
        plan.withColumn("prefix", shiftright("threshold", remaining_bits)),
        ["source", "prefix"],
        null_safe=True,
    )
    histogram = matched.groupBy(
        *plan.columns, shiftright("lot", bucket_shift).alias("bucket")
    ).agg(
        F.sum("size").alias("size"),
        F.min("lot").alias("first"),
        F.max("lot").alias("last"),
    )
    window = Window.partitionBy("source", "budget").orderBy("bucket")
    remaining = col("missing") - (F.sum("size").over(window) - col("size"))
    reaches_target = (remaining <= col("size")) | lead("bucket").over(window).isNull()
    boundary = histogram.withColumns(
        {"rest": remaining, "holds": (remaining > 0) & reaches_target}
    ).filter("holds")

    is_single_hash = col("first") == col("last")
    round_up = (2 * col("rest") >= col("size")).cast("int")
    threshold = when(is_single_hash, col("first") + round_up)
    return boundary.withColumns(
        {
            "threshold": threshold.otherwise(shiftleft("bucket", bucket_shift)),
            "missing": when(is_single_hash, 0.0).otherwise(col("rest")),
        }
    ).select(*plan.columns)
