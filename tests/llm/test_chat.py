"""Tests for chat formatting and role repair. All conversations in this file are synthetic."""

import random
import re
from functools import cache
from itertools import pairwise, product

from hirelake.llm import chat as formatting
from hirelake.llm import queries
from hirelake.llm.chat import ChatTemplate, format_chats
from hirelake.llm.documents import CORPUS_TABLES, read_corpus_table
from hirelake.llm.role_repair import START, TurnRules, min_cost_paths
from hirelake.sources.tables import literal_table
from tests.compare import rows_of
from tests.llm.corpus import with_clashing_columns

RULES = TurnRules()
ROLES = ["system", "user", "assistant", "tool"]
COMPACT_TEMPLATE = ChatTemplate(opening="<{role}:", closing=">", joint="+")


def make_turns(spark, rows):
    return with_clashing_columns(
        literal_table(spark, rows, CORPUS_TABLES["conversations"])
    )


@cache
def least_cost(state, roles, insertions=3):
    """Compute the minimum repair cost by brute force, trying every edit at every turn."""
    costs = [0] if not roles and state in RULES.final else []
    for role in RULES.follows[state] if insertions else ():
        costs.append(RULES.insert_cost + least_cost(role, roles, insertions - 1))
    for role in {*RULES.follows[state], state} - {START} if roles else ():
        edit_cost = RULES.relabel_cost * (role != roles[0]) + RULES.merge_cost * (
            role == state
        )
        costs.append(edit_cost + least_cost(role, roles[1:]))
    return min(costs, default=10**6)


def test_repair_is_valid_and_minimum_cost_for_all_short_sequences():
    for roles in (
        sequence for n in range(1, 6) for sequence in product([*ROLES, None], repeat=n)
    ):
        (best,) = min_cost_paths(
            START, [*(RULES.steps[role] for role in roles), RULES.ending]
        )
        repaired_roles = [
            r for e in best.label if not e.merged for r in (*e.inserted, e.role) if r
        ]
        assert best.cost == least_cost(START, roles)
        assert all(
            next_role in RULES.follows[role]
            for role, next_role in pairwise([START, *repaired_roles])
        )
        assert repaired_roles[-1] in RULES.final


def test_renders_all_edit_types_and_edge_case_rows(spark):
    chats = {
        1: [(0, "system", "s"), (1, " Human", "q"), (2, "assistant", "a")],
        2: [
            (0, "user", "q"),
            (0, "user", "q"),
            (None, "assistant", "é🚀"),
            (5, "assistant", None),
        ],
        3: [(0, "assistant", "a")],
        4: [(0, "user", "q"), (1, None, "a"), (2, "user", "{role}")],
        None: [(0, "user", "x" * 200_000), (1, "narrator", "")],
    }
    turns = make_turns(
        spark, [(conv_id, *turn) for conv_id in chats for turn in chats[conv_id]]
    )
    edit_columns = ("n_merged", "n_relabelled", "n_inserted")
    rendered = format_chats(turns, template=COMPACT_TEMPLATE).select(
        "conv_id", "text", "target_spans", *edit_columns
    )
    assert rows_of(rendered) == [
        (1, "<system:s><user:q><assistant:a>", [(29, 30)], 0, 0, 0),
        (2, "<user:q+q><assistant:+é🚀>", [(22, 24)], 2, 0, 0),
        (3, "<user:><assistant:a>", [(18, 19)], 0, 0, 1),
        (4, "<user:q><assistant:a><user:{role}><assistant:>", [(19, 20)], 0, 1, 1),
        (None, f"<user:{'x' * 200_000}><assistant:>", [], 0, 1, 0),
    ]


def test_split_conversations_match_unsplit_output(spark, at_scale):
    rng = random.Random(0)
    conv_ids = (
        [None] * 300
        + [1] * 600
        + [conv_id for conv_id in range(2, 30) for _ in range(conv_id)]
    )
    rows = [
        (conv_id, n // 2, rng.choice([*ROLES, "?"]), f"t{n}")
        for n, conv_id in enumerate(conv_ids)
    ]
    unsplit = format_chats(make_turns(spark, rows), template=COMPACT_TEMPLATE).collect()
    rng.shuffle(rows)
    parts = format_chats(
        make_turns(at_scale, rows), template=COMPACT_TEMPLATE, part_turns=7
    ).collect()
    assert len(unsplit) == 30 and max(part.n_turns for part in parts) == 7
    for chat in unsplit:
        chat_parts = sorted(
            (part for part in parts if part.conv_id == chat.conv_id),
            key=lambda p: p.part,
        )
        assert "".join(part.text for part in chat_parts) == chat.text
        assert sum(part.cost for part in chat_parts) == chat.cost
        target_texts = [
            part.text[start:end]
            for part in chat_parts
            for start, end in part.target_spans
        ]
        assert target_texts == [
            chat.text[start:end] for start, end in chat.target_spans
        ]


def test_group_size_is_bounded_by_part_turns(spark, monkeypatch):
    max_group_sizes = []
    original_in_parts = formatting._in_parts

    def spy_in_parts(df, size, *fields):
        groups = original_in_parts(df, size, *fields)
        max_group_sizes.append(groups.selectExpr("max(size(members))").first()[0])
        return groups

    monkeypatch.setattr(formatting, "_in_parts", spy_in_parts)
    roles = tuple(random.Random(1).choices([*ROLES, None], k=70))
    turns = make_turns(spark, [(1, n, role, "t") for n, role in enumerate(roles)])
    parts = format_chats(turns, template=COMPACT_TEMPLATE, part_turns=4).collect()
    assert max(max_group_sizes) == 4 and len(parts) == 18
    assert sum(part.cost for part in parts) == least_cost(START, roles)


def test_preserves_all_input_turns_in_order(spark, sample_dir):
    chats = queries.formatted_chats(spark, sample_dir).orderBy("conv_id").collect()
    rendered_turns = re.findall(
        r"(?s)<\|im_start\|>(\w+)\n(.*?)<\|im_end\|>", "".join(c.text for c in chats)
    )
    input_turns = read_corpus_table(spark, sample_dir, "conversations").orderBy(
        "conv_id", "turn"
    )
    assert [turn for turn in rendered_turns if turn[1]] == input_turns.select(
        "role", "text"
    ).collect()
