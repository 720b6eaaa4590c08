"""The prefix trie of conversations, against one built turn by turn."""

import hashlib
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from changelake.llm import queries
from changelake.llm.conversation_trie import prefix_trie

SCHEMA = "conv_id long, turn int, role string, text string"


def plain(turns, members=()):
    """Rows of the trie from sets of members of every opening."""
    convs = {c: [] for c in members}
    for conv, turn, role, text in turns:
        if conv is not None:
            convs.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    paths = {c: tuple((role, text) for *_, role, text in sorted(own)) for c, own in convs.items()}
    nodes = defaultdict(list)
    for conv, path in sorted(paths.items()):
        for depth in range(len(path) + 1):
            nodes[path[:depth]].append(conv)
    children = defaultdict(list)
    for path in nodes:
        if path:
            children[path[:-1]].append(path)

    def below(path):
        leaves, saved = 0, (len(nodes[path]) - 1) * len(path[-1][1].encode().split()) if path else 0
        for child in children[path]:
            more, words = below(child)
            leaves, saved = leaves + more, saved + words
        return leaves or 1, saved

    return sorted((own[0], len(path), nodes[path[:-1]][0] if path else None, len(own), len(children[path]), *below(path),
                   hashlib.sha256(",".join(str(c) for c in own if len(paths[c]) == len(path)).encode()).hexdigest())
                  for path, own in nodes.items())


def trie(spark, turns, members=None, **options):
    df = spark.createDataFrame(turns, SCHEMA).repartition(3)
    if members is not None:
        members = spark.createDataFrame([(c,) for c in members], "conv_id long")
    return sorted(map(tuple, prefix_trie(df, members, **options).collect()))


texts = st.sampled_from([None, "", "a", "a b", "b  c\n"])


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.lists(st.tuples(st.sampled_from([None, "user"]), texts), min_size=1, max_size=5), max_size=12))
def test_equals_plain_version(spark, convs):
    turns = [(c * 7 % 100, None if i == 0 else i, *turn) for c, own in enumerate(convs) for i, turn in enumerate(own)]
    assert trie(spark, turns) == plain(turns)


def test_small_chunks_and_deep_conversations(spark):
    # Made-up chats: most share their first turns, some go on for long.
    turns = [(c, t, "user", f"turn {t if t < 3 else t * (c % 17)}") for c in range(300) for t in range(2 + c % 9)]
    turns += [(c, t, "bot", "on and on") for c in (1000, 1001) for t in range(60 + c % 2)]
    expected = plain(turns, range(298, 310))
    assert trie(spark, turns, range(298, 310), chunk=20) == expected
    assert trie(spark, turns, range(298, 310)) == expected


def test_odd_rows(spark):
    turns = [(1, 0, "user", "hi"), (1, 0, "user", "hi"), (None, 0, "user", "lost"), (2, None, None, None), (3, 5, "", ""),
             (-4, 1, "us", "erhi"), (-5, 1, "user", "hi")]
    assert trie(spark, turns) == plain(turns)
    assert trie(spark, []) == []
    assert trie(spark, [], [9, 8]) == plain([], [9, 8])


def test_conversations_table(spark, sf0001):
    turns = queries.table(spark, sf0001, "conversations")
    rows = [tuple(r) for r in turns.select("conv_id", "turn", "role", "text").collect()]
    assert sorted(map(tuple, prefix_trie(turns).collect())) == plain(rows)
