import hashlib
import random
from collections import defaultdict

import pytest

from mizan.llm.prefix_trie import prefix_trie, turn_sequences


def by_hand(conversations):
    """Every node from a dictionary of all beginnings."""
    members, children = defaultdict(list), defaultdict(set)
    for c, s in conversations.items():
        for d in range(len(s) + 1):
            members[s[:d]].append(c)
            if d:
                children[s[:d - 1]].add(s[:d])
    leaves, saved = {}, {}
    for s in sorted(members, key=len, reverse=True):
        leaves[s] = sum(leaves[k] for k in children[s]) or 1
        saved[s] = sum(saved[k] for k in children[s]) + ((len(members[s]) - 1) * len(s[-1][1]) if s else 0)
    ends = {s: ",".join(map(str, sorted(c for c in m if conversations[c] == s))) for s, m in members.items()}
    return sorted((min(m), len(s), min(members[s[:-1]]) if s else -1, len(m), len(children[s]), leaves[s], saved[s],
                   hashlib.sha256(ends[s].encode()).hexdigest()) for s, m in members.items())


def nodes(df):
    return sorted((r.conv_id, r.depth, -1 if r.parent_conv_id is None else r.parent_conv_id, r.n_convs, r.n_children,
                   r.n_leaves, r.saved_tokens, r.ends_sha256) for r in df.collect())


@pytest.mark.parametrize("range_turns", [500_000, 40])
def test_nodes_equal_a_dictionary_of_beginnings(spark, range_turns):
    rng = random.Random(5)
    made_up = {c: tuple((rng.choice(["user", "assistant"]), "ab"[:rng.randint(1, 2)] * rng.randint(0, 2)) for _ in range(rng.randint(1, 6)))
               for c in range(150)}
    made_up |= {c: (("user", "the same"), ("assistant", "answer")) for c in range(200, 320)}  # one very common conversation
    made_up[400] = made_up[401] = tuple(("user", str(i)) for i in range(40))  # longer than one matrix is wide
    rows = [(c, i, role, text) for c, s in made_up.items() for i, (role, text) in enumerate(s)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    assert nodes(prefix_trie(turn_sequences(turns), range_turns)) == by_hand(made_up)


def test_odd_turns(spark):
    made_up = [(1, 2, "user", "b"), (1, None, None, "a"), (2, 1, "", "a"), (2, 5, "user", None), (2, 5, "user", None)]
    turns = spark.createDataFrame(made_up, "conv_id long, turn long, role string, text string")
    got = nodes(prefix_trie(turn_sequences(turns)))
    assert got == by_hand({1: (("", "a"), ("user", "b")), 2: (("", "a"), ("user", ""), ("user", ""))})
    assert prefix_trie(turn_sequences(turns.limit(0))).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    turns = spark.createDataFrame([(7, 1, "user", "a")], "conv_id long, turn long, role string, text string")
    c = turn_sequences(turns)
    none = c.selectExpr("conv_id + 1 AS conv_id", "slice(turns, 1, 0) AS turns")
    assert nodes(prefix_trie(c.unionByName(none))) == by_hand({7: (("user", "a"),), 8: ()})
    assert nodes(prefix_trie(none)) == by_hand({8: ()})
