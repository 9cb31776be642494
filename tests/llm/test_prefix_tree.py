"""The tree of small made-up conversations, against one built turn by turn."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from starmart.llm import prefix_tree as trees

SCHEMA = "conv_id long, turn long, role string, text string, depth string, x int"


def _expected(talks: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members = defaultdict(list)
    for key, said in talks.items():
        for depth in range(len(said) + 1):
            members[tuple(said[:depth])].append(key)
    out = []
    for node, own in members.items():
        below = [other for other in members if other[: len(node)] == node]
        children = [other for other in below if len(other) == len(node) + 1]
        leaves = [leaf for leaf in below if not any(other[:-1] == leaf for other in members if other)]
        saved = sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other)
        ends = ",".join(map(str, sorted(key for key in own if len(talks[key]) == len(node))))
        parent = min(members[node[:-1]]) if node else None
        out.append((min(own), len(node), parent, len(own), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(out, key=str)


@pytest.mark.parametrize("block", [1, 3, 8])
def test_tree_equals_one_built_turn_by_turn(spark, monkeypatch, block):
    monkeypatch.setattr(trees, "_LOW_BITS", 2)
    rng = random.Random(block)
    talks = {7: [], 30: [("", "")], 31: [("", "é𝄞")]}
    for key in range(40, 100):  # made up: long shared beginnings, copies, and conversations that end where others go on
        like = rng.choice(list(talks.values()))
        talks[key] = like[: rng.randint(0, len(like))] + [(rng.choice("ua"), rng.choice(["yes", "no", "more"])) for _ in range(rng.randint(0, 6))]
    rows = [(key, place or None, role or None, text or None, "y", 1) for key, said in talks.items() for place, (role, text) in enumerate(said)]
    rng.shuffle(rows)
    every = spark.createDataFrame([(key,) for key in talks], "conv_id long")
    found = trees.prefix_tree(spark.createDataFrame(rows, SCHEMA), every, block=block)
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(talks)


def test_no_conversations_or_turns(spark):
    none = spark.createDataFrame([], SCHEMA)
    assert trees.prefix_tree(none).count() == 0
    rows = trees.prefix_tree(none, spark.createDataFrame([(3,), (2,)], "conv_id long")).collect()
    assert [tuple(r)[:7] for r in rows] == [(2, 0, None, 2, 0, 1, 0)]
    assert rows[0].ends_sha256 == hashlib.sha256(b"2,3").hexdigest()
