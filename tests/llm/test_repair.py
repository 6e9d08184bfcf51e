"""Conversation repair on small conversations made up for the tests."""

from salesmart.llm import repair

SCHEMA = "conv_id long, turn long, role string, text string, place string, cost string"


def edits(spark, rows):
    turns = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return {r.conv_id: r for r in repair.summarise(repair.repair(turns)).collect()}


def test_repair_of_odd_conversations(spark):
    got = edits(spark, [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hello?"), (1, 2, "assistant", "Hello."),
        (2, 0, "assistant", "Hi."), (2, 1, "user", "Who?"),
        (3, 0, "user", "Where?"), (3, 0, "user", "Where?"), (3, 5, "assistant", "There."), (3, 9, "user", "\t"),
        (4, None, None, None), (4, 1, "tool", "42."), (4, 2, "assistant", "It is"),
        (None, 3, "user", "Nobody?"),
    ])
    assert {k: (r.audit, r.cost, r.gaps, r.illegal) for k, r in got.items()} == {
        1: ("KKK", 0, 0, 0),
        2: ("IKKI", 6, 0, 0),
        3: ("KDKD", 8, 7, 1),
        4: ("DRK", 10, 0, 2),
        None: ("KI", 3, 0, 0),
    }
    assert (got[3].duplicate, got[3].blank, got[4].blank, got[4].truncated) == (1, 1, 1, 1)


def test_repaired_turns_and_an_empty_table(spark):
    turns = spark.createDataFrame([(7, 1, "user", "Now?"), (7, 2, "user", "Yes."), (7, 4, "user", "And then")], "conv_id long, turn long, role string, text string")
    assert [(r.place, r.edit, r.turn, r.role, r.text) for r in repair.repair(turns).collect()] == [
        (0, "K", 1, "user", "Now?"), (1, "R", 2, "assistant", "Yes."), (2, "D", 4, "user", "And then"),
    ]
    assert repair.repair(turns.limit(0)).collect() == []
    assert repair.summarise(repair.repair(turns.limit(0))).collect() == []


def test_a_long_conversation_is_settled_on_the_way(spark):
    rows = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(40_000) if i != 20_001]
    got = edits(spark, rows)[1]
    assert (got.gaps, got.cost, got.illegal, len(got.audit)) == (1, 3, 1, 40_000)
    parser = repair.Parser()
    for i in range(2000):
        list(parser.read((i, ("user", "assistant")[i % 2], f"Turn {i}.", "", False)))
        assert len(parser.turns) <= 2 * repair.SETTLE_EVERY and len(parser.tops) <= 4


def test_a_long_conversation_of_one_role(spark):
    got = edits(spark, [(1, i, "user", f"Turn {i}.") for i in range(30_000)])[1]
    assert (got.cost, got.audit) == (45_000, "KR" * 15_000)
