"""Format conversations for training: apply a minimum-cost role repair, then a chat template.

Long conversations are split into parts so that no task has to hold one in full. Each part is
summarized by its minimum cost between every pair of states, and the same path search over those
summaries determines the boundary states. Summaries are split recursively, so no group ever exceeds
the part size. The result is identical to repairing the whole conversation at once.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    floor,
    lit,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from hirelake.llm.documents import text_or_empty
from hirelake.llm.role_repair import START, Transition, Step, TurnRules, min_cost_paths
from hirelake.operators.joins import is_small, join_on
from hirelake.operators.ordering import OrderedGroups
from hirelake.shipping import ship_package
from hirelake.sources.scratch import materialize

_BATCH_ROWS = 256
_RENDERED_SCHEMA = """part bigint, n_parts bigint, text string, roles array<string>,
    target_spans array<struct<start: bigint, end: bigint>>, n_turns bigint, n_merged bigint,
    n_relabelled bigint, n_inserted bigint, cost bigint"""
_SUMMARY_SCHEMA = """place bigint, length bigint,
    routes array<struct<entry: string, exit: string, cost: bigint>>"""
_BOUNDARY_SCHEMA = "part bigint, entry string, exit string"


@dataclass(frozen=True)
class ChatTemplate:
    """Turn prefix and suffix, the separator between merged turns, and the role to train on."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    joint: str = "\n\n"
    target_role: str = "assistant"


def format_chats(
    turns: DataFrame,
    rules: TurnRules | None = None,
    template: ChatTemplate | None = None,
    part_turns: int = 1024,
) -> DataFrame:
    """Repair and render turns with the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Returns one row per conversation, or one per ``part`` if it exceeds ``part_turns`` turns;
    concatenating the ``n_parts`` texts in order gives the full conversation. ``roles`` lists the
    turns that start in the row, and ``target_spans`` holds the target role's code point ranges in
    ``text``. The other columns hold the input turn count, the edit counts and the edit ``cost``.

    Turns are never dropped and their text is never modified. They are ordered by turn number (nulls
    last), role and text hash, so duplicate rows become repeated turns. Null text is treated as
    empty, and all rows with a null ``conv_id`` form one conversation.
    """
    ship_package()
    rules = rules or TurnRules()
    template = template or ChatTemplate()
    turns = turns.select("conv_id", "turn", "role", text_or_empty().alias("text"))
    turns = turns.withColumn("lot", xxhash64("text"))
    ordered = OrderedGroups.of(
        turns, ["conv_id"], [asc_nulls_last("turn"), "role", "lot"]
    )
    numbered = ordered.with_sums(
        running={"place": lit(1)}, totals={"length": lit(1)}
    ).rows
    parts = _in_parts(numbered, part_turns, "role", "text")
    max_turns = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0
    if max_turns > part_turns:
        role_parts = _in_parts(
            numbered.filter(col("length") > part_turns), part_turns, "role"
        )
        summaries = _summarize_parts(role_parts, _turn_steps, rules)
        max_parts = math.ceil(max_turns / part_turns)
        parts = _with_boundary_states(
            parts, summaries, max_parts, max(part_turns, 2), rules
        )
    return _flat_map_rows(
        parts, partial(_render_part, rules=rules, template=template), _RENDERED_SCHEMA
    )


def _in_parts(rows: DataFrame, size: int, *fields: str) -> DataFrame:
    """Group rows into parts by ``place`` (1 to ``length``), collecting them as ``members``."""
    part = floor((col("place") - 1) / size).alias("part")
    n_parts = ceil(col("length") / size).alias("n_parts")
    members = sort_array(collect_list(struct("place", *fields))).alias("members")
    return rows.groupBy("conv_id", part, n_parts).agg(members)


def _summarize_parts(
    parts: DataFrame, get_steps: Callable, rules: TurnRules
) -> DataFrame:
    """Compute each part's minimum-cost paths from every state, as one row for ``_in_parts``."""

    def summarize_part(part: dict) -> Iterator[dict]:
        steps = get_steps(part, rules)
        paths = [
            {"entry": entry_state, "exit": path.state, "cost": path.cost}
            for entry_state in rules.follows
            for path in min_cost_paths(entry_state, steps)
        ]
        yield {"place": part["part"] + 1, "length": part["n_parts"], "routes": paths}

    return materialize(
        _flat_map_rows(parts, summarize_part, _SUMMARY_SCHEMA), "summaries"
    )


def _with_boundary_states(
    parts: DataFrame, summaries: DataFrame, max_parts: int, size: int, rules: TurnRules
) -> DataFrame:
    """Add the optimal repair's entry and exit states to each part that has a summary."""

    def resolve_boundaries(group: dict) -> list[dict]:
        return _min_cost_path(group, _summary_steps(group, rules)).label

    groups = _in_parts(summaries, size, "routes")
    if max_parts > size:
        group_summaries = _summarize_parts(
            groups.filter("n_parts > 1"), _summary_steps, rules
        )
        groups = _with_boundary_states(
            groups, group_summaries, math.ceil(max_parts / size), size, rules
        )
    boundaries = materialize(
        _flat_map_rows(groups, resolve_boundaries, _BOUNDARY_SCHEMA), "borders"
    )
    boundaries = broadcast(boundaries) if is_small(boundaries) else boundaries
    return join_on(parts, boundaries, ["conv_id", "part"], "left", null_safe=True)


def _turn_steps(part: dict, rules: TurnRules) -> list[Step]:
    steps = [rules.steps[rules.known_role(turn["role"])] for turn in part["members"]]
    return [*steps, rules.ending] if part["part"] == part["n_parts"] - 1 else steps


def _summary_steps(group: dict, rules: TurnRules) -> list[Step]:
    steps = [{state: [] for state in rules.follows} for _ in group["members"]]
    for step, summary in zip(steps, group["members"]):
        for path in summary["routes"]:
            boundaries = path | {"part": summary["place"] - 1}
            step[path["entry"]].append(
                Transition(path["exit"], path["cost"], boundaries)
            )
    return steps


def _min_cost_path(part: dict, steps: list[Step]) -> Transition:
    """Find the minimum-cost path between boundary states, which a whole conversation omits."""
    entry_state = part.get("entry") or START
    exit_state = part.get("exit") or START
    (best_path,) = [
        path for path in min_cost_paths(entry_state, steps) if path.state == exit_state
    ]
    return best_path


def _render_part(
    part: dict, rules: TurnRules, template: ChatTemplate
) -> Iterator[dict]:
    best_path = _min_cost_path(part, _turn_steps(part, rules))
    edits, turns = best_path.label, part["members"]
    fragments, roles, spans, offset = [], [], [], 0
    for edit, turn in zip(edits, [*turns, {"text": template.closing}]):
        prefix = template.joint if edit.merged else ""
        for role in () if edit.merged else filter(None, (*edit.inserted, edit.role)):
            prefix += template.closing if roles or part["part"] > 0 else ""
            prefix += template.opening.format(role=role)
            roles.append(role)
        fragments += [prefix, turn["text"]]
        offset += len(prefix) + len(turn["text"])
        if edit.role == template.target_role and turn["text"]:
            spans.append({"start": offset - len(turn["text"]), "end": offset})
    input_roles = [rules.known_role(turn["role"]) for turn in turns]
    yield {
        "part": part["part"],
        "n_parts": part["n_parts"],
        "text": "".join(fragments),
        "roles": roles,
        "target_spans": spans,
        "n_turns": len(turns),
        "n_merged": sum(edit.merged for edit in edits),
        "n_relabelled": sum(
            edit.role != role for edit, role in zip(edits, input_roles)
        ),
        "n_inserted": sum(len(edit.inserted) for edit in edits),
        "cost": best_path.cost,
    }


def _flat_map_rows(rows: DataFrame, function: Callable, schema_ddl: str) -> DataFrame:
    """Flat-map ``function`` over the rows, copying each row's ``conv_id`` to its output rows."""
    schema = StructType([rows.schema["conv_id"], *StructType.fromDDL(schema_ddl)])
    arrow_schema = to_arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _BATCH_ROWS):
                chunk = batch.slice(start, _BATCH_ROWS).to_pylist()
                outputs = [
                    out | {"conv_id": row["conv_id"]}
                    for row in chunk
                    for out in function(row)
                ]
                yield pa.RecordBatch.from_pylist(outputs, arrow_schema)

    return rows.mapInArrow(map_batches, schema)
