import pytest

from mallpulse.llm import quotes

# Made-up messages: (id, sent, role, text).
MAIL = [
    (1, 10, "user", "Where is the  shop?\n\nThanks"),
    (2, 20, "assistant", "On Monday, A wrote:\n> where is the\n> shop?\n\nOn floor two."),
    (3, 30, "user", "> On floor two.\n>> Where is the shop?\nAnd the lift?"),
    # the message that this one answers is missing; what it quoted leads back to 3
    (4, 40, "assistant", "> lost words\n> > And the lift?\nBehind you."),
    (5, 15, "user", "Thanks"),
    (6, 50, "user", "> Thanks\nWelcome"),
    (7, 60, None, None),
    (8, 5, "user", "> never written"),
    (9, 70, "user", "   "),
]


@pytest.mark.parametrize("bucket", [1, 20_000])
def test_reply_tree(spark, monkeypatch, bucket):
    monkeypatch.setattr(quotes, "EVENTS_A_BUCKET", bucket)
    mail = spark.createDataFrame(MAIL, "message_id long, sent int, role string, text string")
    got = {r.message_id: r for r in quotes.link_quotes(mail).collect()}
    assert {i: r.parent_id for i, r in got.items()} == {1: None, 2: 1, 3: 2, 4: 3, 5: None, 6: 5, 7: None, 8: None, 9: None}
    assert {i: r.conversation_id for i, r in got.items()} == {1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 7, 8: 8, 9: 9}
    assert [got[i].text for i in (2, 3, 7, 8)] == ["On floor two.", "And the lift?", "", ""]
    assert got[3].n_quotes == 2 and got[3].turn == "<|user|>\nAnd the lift?"


def test_empty_table_and_missing_ids(spark):
    schema = "message_id long, sent long, role string, text string"
    assert quotes.link_quotes(spark.createDataFrame([], schema)).collect() == []
    rows = quotes.link_quotes(spark.createDataFrame([(None, None, "user", "> a\nb"), (None, 1, "user", "a")], schema)).collect()
    assert [(r.conversation_id, r.parent_id) for r in rows] == [(None, None)] * 2
