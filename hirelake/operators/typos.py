"""Find strings at edit distance 1 without comparing all pairs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    greatest,
    least,
    length,
    levenshtein,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substr,
    xxhash64,
)

from hirelake.sources.scratch import materialize


def one_edit_pairs(df: DataFrame) -> DataFrame:
    """Return pairs of rows whose ``text`` values are at edit distance 1, counted in code points.

    Texts must be distinct. Rows are returned as structs ``a`` and ``b``, with ``a.text < b.text``.

    Two texts differ by a substitution if deleting the same position from both gives the same
    string, and by an insertion if a deletion from one gives the other. Both cases are equi-joins
    on the hash of a deletion variant, in which every match is a true pair. The cost therefore
    scales with total text length and output size, and only hashes and IDs are shuffled.
    """
    indexed = materialize(df.withColumn("id", monotonically_increasing_id()), "texts")
    text, pos = col("text"), col("gap")
    variant_hash = xxhash64(
        concat(substr(text, lit(1), pos - 1), substr(text, pos + 1))
    )
    variants = (
        indexed.filter(text != "")
        .withColumn("gap", explode(sequence(lit(1), length(text))))
        .select(variant_hash.alias("remainder"), "gap", "id")
    )
    originals = indexed.select(
        xxhash64(text).alias("remainder"), col("id").alias("other_id")
    )
    # The planner's size estimate ignores the explode, so it might otherwise broadcast this table.
    variants = variants.hint("merge")
    substitutions = variants.join(
        variants.withColumnRenamed("id", "other_id"), ["remainder", "gap"]
    )
    insertions = variants.join(originals, "remainder")
    pairs = substitutions.filter(col("id") < col("other_id")).unionByName(insertions)
    pairs = materialize(pairs.select("id", "other_id").distinct(), "pairs")

    row_struct = struct(text, *[column for column in df.columns if column != "text"])
    for key, side in (("id", "a"), ("other_id", "b")):
        pairs = pairs.join(
            indexed.select(col("id").alias(key), row_struct.alias(side)), key
        )
    return pairs.filter(levenshtein("a.text", "b.text", 1) == 1).select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    )
