"""Tests that conversation repair finds the minimum-cost edit script for any page size."""

import random
import re
from collections import defaultdict
from hashlib import md5, sha256
from itertools import pairwise, product

import pyarrow as pa
import pytest

from milepost.errors import InvalidRequestError
from milepost.llm.conversation_repair import FAULTS, ConversationRepair
from milepost.llm.queries import repair_report
from milepost.llm.repair_search import DONE, END, START, EditCosts, route
from tests.results import to_row_counts, rows

# All conversations in this file are synthetic.
RNG = random.Random(15)
CHEAP_INSERTS = EditCosts(rerole=3, delete=4, insert=1, truncated=2)
WELL_FORMED_PATTERN = re.compile("(s?(ua)+)?")


def make_conversations(spark, turn_rows):
    types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
    columns = {
        name: pa.array([row[i] for row in turn_rows], types[name])
        for i, name in enumerate(types)
    }
    conflicting_columns = dict.fromkeys(
        ("key", "digest", "order", "edit", "a.b"), columns["role"]
    )
    return spark.createDataFrame(pa.table(columns | conflicting_columns)).coalesce(3)


def detect_faults(turns):
    for i, (role, text) in enumerate(turns):
        last_char = text.rstrip(" \t\n\v\f\r")[-1:]
        flags = not last_char, (role, text) in turns[:i], last_char not in ".!?"
        yield next((fault for fault, detected in zip(FAULTS, flags) if detected), None)


def find_best_edit_script(turns, costs=EditCosts()):
    """Return the cheapest script's (cost, audit, turns), keeping one candidate per final role."""
    scripts = [(0, "", ())]

    def extend_scripts(options):
        best = {}
        for (cost, audit, repaired), (edit_cost, edit, new_turns) in product(
            scripts, options
        ):
            initials = "".join(role[:1] or "?" for role, _ in repaired[-2:] + new_turns)
            if len(repaired) > 2 and initials[0] == "a":
                initials = f"u{initials}"
            if any(
                WELL_FORMED_PATTERN.fullmatch(initials + suffix)
                for suffix in ("", "a", "ua")
            ):
                script = cost + edit_cost, audit + edit, repaired + new_turns
                best[initials[-1:]] = min(script, best.get(initials[-1:], script))
        scripts[:] = best.values()

    roles = ("user", "assistant")
    insertions = [(0, "", ()), *((costs.insert, "I", ((role, ""),)) for role in roles)]
    for turn, fault in [*zip(turns, detect_faults(turns)), (None, None)]:
        extend_scripts(insertions)
        extend_scripts(insertions)
        if turn:
            options, penalty = [(costs.delete, "D", ())], costs.truncated * (
                fault == "truncated"
            )
            if fault in (None, "truncated"):
                options.append((penalty, "K", (turn,)))
                options += [
                    (penalty + costs.rerole, "R", ((role, turn[1]),)) for role in roles
                ]
            extend_scripts(options)
    return min(
        s
        for s in scripts
        if WELL_FORMED_PATTERN.fullmatch("".join(r[0] for r, _ in s[2]))
    )


def group_sorted_turns(turn_rows):
    def sort_key(row):
        turn, role, text = row
        return turn is not None, turn, role, text[:32], md5(text.encode()).digest()

    grouped = defaultdict(list)
    for conv_id, turn, role, text in turn_rows:
        grouped[conv_id].append((turn, role or "", text or ""))
    return {conv_id: sorted(turns, key=sort_key) for conv_id, turns in grouped.items()}


def expected_report(conversation):
    turn_numbers = {turn for turn, *_ in conversation} - {None}
    turns = [row[1:] for row in conversation]
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[:1] + b[:1] not in ("su", "ua", "au") for (a, _), (b, _) in pairwise(turns)
    )
    cost, audit, repaired = find_best_edit_script(turns)
    digest = sha256("\n".join(map(":".join, repaired)).encode()).hexdigest()
    return (
        gaps,
        *map(list(detect_faults(turns)).count, FAULTS),
        invalid_transitions,
        cost,
        audit,
        digest,
    )


def make_shuffled_turns(num_conversations, max_turns):
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "admin", "", None]
    endings = [".", ".", ".", "?\n", "! ", "é.", "", ". x"]
    turn_rows = []
    for conv_id in [None, *range(num_conversations)]:
        for turn in range(max_turns if conv_id == 0 else RNG.randrange(1, 12)):
            text = RNG.choice(
                [f"{RNG.randrange(99)}{RNG.choice(endings)}"] * 9 + [None, " \t"]
            )
            turn_number = RNG.choice([turn] * 9 + [None, 3, turn + 20])
            turn_rows += [(conv_id, turn_number, RNG.choice(roles), text)] * RNG.choice(
                [1] * 9 + [2]
            )
    return RNG.sample(turn_rows, len(turn_rows))


@pytest.mark.parametrize("costs", [EditCosts(), CHEAP_INSERTS])
def test_search_finds_minimum_cost_edit_script(costs):
    def enumerate_scripts(codes):
        slots = [
            [
                (costs.insert * len(roles), "I" * len(roles), roles)
                for roles in ("", "u", "a", "ua")
            ]
        ]
        for initial, condition in codes:
            penalty = costs.truncated * (condition == "~")
            keep_options = [
                (penalty, "K", initial),
                *((penalty + costs.rerole, "R", role) for role in "ua"),
            ]
            slots += [
                [(costs.delete, "D", ""), *keep_options * (condition != "-")],
                slots[0],
            ]
        for choices in product(*slots):
            edit_costs, edits, initials = zip(*choices)
            if WELL_FORMED_PATTERN.fullmatch("".join(initials)):
                yield sum(edit_costs), "".join(edits)

    turn_codes = [initial + condition for initial in "sua?" for condition in "+~-"]
    pages = [
        *product(turn_codes),
        *product(turn_codes, turn_codes),
        *product(("s+", "u+", "a+", "a~"), repeat=3),
    ]
    for codes in pages:
        *_, edit_costs, edits, _ = zip(
            *route(";".join([*codes, END]), START, DONE, costs)
        )
        assert (sum(edit_costs), "".join(edits)) == min(enumerate_scripts(codes))


def test_report_matches_reference_implementation(spark):
    turn_rows = [
        *make_shuffled_turns(300, 200),
        (-1, 0, "user", "long " * 200_000 + "?"),
        (-1, 1, "x", "Yes."),
    ]
    turns_df = make_conversations(spark, turn_rows)
    expected = [
        (conv_id, *expected_report(turns))
        for conv_id, turns in group_sorted_turns(turn_rows).items()
    ]
    report_df = repair_report(
        turns_df, turns_df.select("conv_id").union(spark.range(-2, -1))
    )
    assert rows(report_df) == to_row_counts(
        *expected, (-2, *[0] * 6, "", sha256().hexdigest())
    )


def test_repair_is_globally_optimal_with_small_pages_and_custom_costs(spark):
    turn_rows = make_shuffled_turns(150, 60)
    actual = defaultdict(tuple)
    repair = ConversationRepair(
        make_conversations(spark, turn_rows), CHEAP_INSERTS, turns_per_page=5
    )
    for conv_id, _, role, text in repair.turns().sort("turn").collect():
        actual[conv_id] += ((role, text),)
    for conv_id, turns in group_sorted_turns(turn_rows).items():
        assert (
            actual[conv_id]
            == find_best_edit_script([row[1:] for row in turns], CHEAP_INSERTS)[2]
        )
    assert set(rows(repair.edits(), "edit")) == {("K",), ("R",), ("D",), ("I",)}


def test_handles_empty_input_and_rejects_invalid_config(spark):
    empty_df = make_conversations(spark, [])
    assert ConversationRepair(empty_df).digests().isEmpty()
    with pytest.raises(InvalidRequestError):
        ConversationRepair(empty_df, turns_per_page=1)
    with pytest.raises(InvalidRequestError):
        EditCosts(insert=0)
