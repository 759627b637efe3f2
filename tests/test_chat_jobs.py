"""Chat jobs against reference SQL and brute-force versions."""

import json

import pytest

from compare import assert_same, duck
from tallybus.plans import chat as P

SQL_JOBS = [
    ("chat_word_counts", P.CHAT_WORD_COUNTS_SQL),
    ("chat_top_words_by_channel", P.CHAT_TOP_WORDS_BY_CHANNEL_SQL),
    ("chat_channel_activity", P.CHAT_CHANNEL_ACTIVITY_SQL),
    ("dedupe_chat_replays", P.DEDUPE_CHAT_REPLAYS_SQL),
    ("chat_ingest_rejects", P.CHAT_INGEST_REJECTS_SQL),
]


@pytest.mark.parametrize("name,sql", SQL_JOBS, ids=[j[0] for j in SQL_JOBS])
@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, data, name, sql):
    base = request.getfixturevalue(data)
    assert_same(getattr(P, name)(spark, base), duck(sql, base))


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    out = {}
    for members in groups.values():
        for n in members:
            out[n] = (min(members), len(members))
    return out


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_nick_identity_groups_match_union_find(spark, request, data):
    base = request.getfixturevalue(data)
    lines = duck("SELECT nick, text FROM chat_lines WHERE command = 'NICK'", base)
    edges = []
    for nick, text in lines.itertuples(index=False, name=None):
        if nick is None or text is None:
            continue
        a, b = nick.strip().lower(), text.strip().lower()
        if a and b:
            edges.append((a, b))
    want = _components(edges)
    got = {r["nick"]: (r["identity"], r["group_size"]) for r in P.nick_identity_groups(spark, base).collect()}
    assert got == want


def test_long_rename_chain(spark):
    from tallybus.operators.graph import connected_components

    chain = [(f"n{i:03d}", f"n{i + 1:03d}") for i in range(60)] + [("x", "y")]
    edges = spark.createDataFrame(chain, "a string, b string")
    got = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert got == {**{f"n{i:03d}": "n000" for i in range(61)}, "x": "x", "y": "x"}


@pytest.mark.parametrize("data", ["sf001", "odd"])
def test_chat_ingest_json(spark, request, data):
    base = request.getfixturevalue(data)
    want = duck(
        """SELECT line_id, lower(channel) AS channel, nick, login, host, text AS message,
                  epoch_us(coalesce(sent_at, received_at)) // 1000 AS created_at
           FROM chat_lines WHERE command = 'PRIVMSG' AND lower(channel) = '#dataeng'""",
        base,
    )
    got = P.chat_ingest(spark, base).collect()
    assert len(got) == len(want)
    expected = {
        int(r.line_id): {"channel": r.channel, "nick": r.nick, "login": r.login, "host": r.host,
                         "message": r.message, "created_at": int(r.created_at)}
        for r in want.itertuples()
    }
    for row in got:
        assert json.loads(row["key"]) == {"channel": "#dataeng"}
        value = json.loads(row["value"])
        exp = {k: (None if v != v else v) for k, v in expected[row["line_id"]].items()}
        assert value == exp


def test_chat_rejects_split_received_lines(spark):
    from tallybus.operators.chat import CHAT_COLUMNS, chat_rejects, irc_chat_records

    # Made-up captured lines: mixed-case channel, null command, null channel, other channel.
    rows = [
        (1, None, None, "s", "PRIVMSG", "#DataEng", "ann", "a", "h", "hello"),
        (2, None, None, "s", "JOIN", "#dataeng", "bob", "b", "h", None),
        (3, None, None, "s", None, "#dataeng", "bob", "b", "h", "?"),
        (4, None, None, "s", "QUIT", None, "cy", "c", "h", "bye"),
        (5, None, None, "s", "PRIVMSG", None, "cy", "c", "h", "lost"),
        (6, None, None, "s", "PRIVMSG", "#other", "dee", "d", "h", "elsewhere"),
        (7, None, None, "s", "PART", "#other", "dee", "d", "h", None),
        (8, None, None, "s", "NOTICE", "#DATAENG", "srv", None, None, "note"),
    ]
    schema = ", ".join(
        f"{c} {t}"
        for c, t in zip(CHAT_COLUMNS, ["bigint", "timestamp", "timestamp"] + ["string"] * 7)
    )
    lines = spark.createDataFrame(rows, schema)
    got = {(r["line_id"], r["reason"]) for r in chat_rejects(lines, ["#dataeng"]).collect()}
    assert got == {(2, "not_a_message"), (3, "not_a_message"), (4, "no_channel"), (5, "no_channel"),
                   (8, "not_a_message")}
    landed = {r["line_id"] for r in irc_chat_records(lines, ["#dataeng"]).collect()}
    assert landed == {1}
    received = {r[0] for r in rows if r[5] is None or r[5].lower() == "#dataeng"}
    assert landed | {i for i, _ in got} == received and not landed & {i for i, _ in got}


def test_components_settle_chains_in_any_order(spark):
    from tallybus.operators.graph import connected_components

    # Ordered so that the smallest number has to pass every other one on its way.
    chain = [0, *range(1000, 0, -1)]
    edges = spark.createDataFrame([*zip(chain, chain[1:]), (2000, 2000)], "a bigint, b bigint")
    got = {r["node"]: r["label"] for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(chain, 0), 2000: 2000}
