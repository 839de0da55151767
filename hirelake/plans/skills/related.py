"""Top co-occurring skills for each skill."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    bit_xor,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    sort_array,
    xxhash64,
)

from hirelake.operators.groups import top_per_key
from hirelake.operators.joins import Lookup, lookup
from hirelake.plans.skills.demand import count_skills_per_vacancy, count_skill_demand
from hirelake.sources.scratch import materialize

# Skill lists up to this length are exploded into pairs. Longer lists are handled separately.
SHORT_LIST_THRESHOLD = 128
_PAIR_KEYS = ["skill", "related_skill"]


def related_skills(
    skills_df: DataFrame, limit: int = 5, short_list: int = SHORT_LIST_THRESHOLD
) -> DataFrame:
    """Return each skill's top ``limit`` related skills, among those that co-occur at least twice.

    Counts are exact for lists of any length, even when a vacancy has so many descriptions that
    it lists nearly every skill.
    """
    sizes = count_skills_per_vacancy(skills_df)
    vacancy_count, max_size = sizes.agg(count("*"), F.max("size")).first()
    if (max_size or 0) <= short_list:
        pairs = _count_short_list_pairs(skills_df)
    else:
        long_list_ids = materialize(
            sizes.filter(col("size") > short_list).drop("size"), "long-lists"
        )
        vacancy_lookup = Lookup(skills_df, long_list_ids, "vac_outid")
        pairs = _add_long_list_pairs(
            materialize(
                _count_short_list_pairs(
                    vacancy_lookup.join(skills_df, long_list_ids, "left_anti")
                ),
                "pairs",
            ),
            materialize(
                vacancy_lookup.join(skills_df, long_list_ids, "left_semi"), "long-lists"
            ),
            limit,
        )
    order_by = [desc("together"), "related_skill"]
    top_pairs = top_per_key(
        pairs.filter(col("together") >= 2), ["skill"], order_by, limit
    )
    top_pairs = materialize(top_pairs, "related")
    demand = count_skill_demand(skills_df)
    related_demand = demand.toDF("related_skill", "related_demand")
    lift = col("together") / col("demand") * vacancy_count / col("related_demand")
    return (
        lookup(top_pairs, related_demand, "related_skill")
        .join(demand, "skill")
        .select("skill", "n", "related_skill", "together", lift.alias("lift"))
    )


def _count_short_list_pairs(skills_df: DataFrame) -> DataFrame:
    """Count co-occurrences (``together``) per ordered pair, exploding each distinct list once."""
    skill_lists = skills_df.groupBy("vac_outid").agg(
        sort_array(collect_list("skill")).alias("skills")
    )
    return (
        skill_lists.groupBy("skills")
        .count()
        .withColumn("skill", explode("skills"))
        .withColumn("related_skill", explode(array_remove("skills", col("skill"))))
        .groupBy(*_PAIR_KEYS)
        .agg(F.sum("count").alias("together"))
    )


def _add_long_list_pairs(
    short_pairs: DataFrame, long_lists: DataFrame, limit: int
) -> DataFrame:
    """Add long-list co-occurrences for every pair that could rank in the top ``limit``."""
    renames = {"skill": "related_skill"}

    # Look up each short-list pair in the long lists that contain its first skill.
    long_matches = lookup(short_pairs, long_lists, "skill").join(
        long_lists.withColumnsRenamed(renames),
        ["vac_outid", "related_skill"],
        "left_semi",
    )
    combined = short_pairs.unionByName(
        long_matches.select(*_PAIR_KEYS, lit(1).alias("together"))
    )
    combined = combined.groupBy(*_PAIR_KEYS).agg(F.sum("together").alias("together"))

    # Any other pair must occur in at least two long lists. Skills in exactly the same long lists
    # have equal co-occurrence counts there, so only the first limit + 1 by name are candidates.
    signatures = (
        long_lists.groupBy("skill")
        .agg(count("*").alias("lists"), bit_xor(xxhash64("vac_outid")).alias("which"))
        .filter(col("lists") >= 2)
    )
    candidates = top_per_key(
        signatures, ["lists", "which"], ["skill"], limit + 1
    ).select("skill")
    candidate_rows = lookup(long_lists, candidates, "skill").withColumnsRenamed(renames)
    recurring_rows = lookup(long_lists, signatures.select("skill"), "skill")
    long_only_pairs = (
        lookup(recurring_rows, materialize(candidate_rows, "companions"), "vac_outid")
        .filter(col("skill") != col("related_skill"))
        .groupBy(*_PAIR_KEYS)
        .agg(count("*").alias("together"))
        .join(short_pairs, _PAIR_KEYS, "left_anti")
    )
    return combined.unionByName(long_only_pairs)
