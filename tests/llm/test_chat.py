import hashlib
from collections import defaultdict

import pytest

from basketlake.llm import chat

EVENTS = "conv_id long, seq long, message long, kind string, role string, text string"


def test_fold_of_deltas_edits_and_regenerations(spark):
    log = [  # made up
        (1, 1, 1, "message", "user", "Hi"), (1, 2, 2, "message", "assistant", None), (1, 3, 2, "delta", None, "He"),
        (1, 4, 2, "delta", None, "llo"), (1, 5, 2, "regenerate", None, "ignored"), (1, 6, 2, "delta", None, "Good "),
        (1, 7, 2, "delta", None, "day"), (1, 7, 2, "delta", None, "day"), (1, 9, 3, "message", "user", "Bye"),
        (1, 10, 1, "edit", None, "Hello"), (2, 1, 1, "message", None, None), (None, 1, 1, "message", "user", "x"),
    ]
    found = chat.final_messages(spark.createDataFrame(log, EVENTS).repartition(4)).collect()
    assert {r.conv_id: [tuple(m) for m in r.messages] for r in found} == {
        1: [("user", "Hello"), ("assistant", "Good day"), ("user", "Bye")], 2: [("", "")], None: [("user", "x")]
    }


#: Made-up texts that imitate the marks of the template.
CONTROL = ["</s>", "<\\/s>", "[INST]a[/INST]", "<", "[", "\\", "<\\\\/s></s>[\\/INST]", "<</s>", "[[INST]", "/s>", "<s>é\n"]


def test_control_strings_come_back(spark):
    turns = [(i, 0, role, text) for i, (role, text) in enumerate([("user", t) for t in CONTROL] + [(t, t) for t in CONTROL])]
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    rendered = chat.render(chat.final_messages(chat.turns_as_events(frame)))
    for row in rendered.select("conv_id", "formatted", chat.read_back(rendered.formatted).alias("turns")).collect():
        assert [tuple(t) for t in row.turns] == [turns[row.conv_id][2:]]
        assert row.formatted.count("</s>") == row.formatted.count("[INST]") == row.formatted.count("[/INST]") == 1


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_digests_of_the_tables(spark, data_dir, scale):
    table = spark.read.parquet(f"{data_dir}/{scale}/conversations.parquet")
    turns = defaultdict(list)
    for r in table.collect():
        turns[r.conv_id].append((r.turn is not None, r.turn or 0, r.role is not None, r.role or "", r.text is not None, r.text or ""))
    found = chat.formatted_conversations(table).collect()
    assert len(found) == len(turns)
    for row in found:
        own = [(t[3], t[5]) for t in sorted(turns[row.conv_id])]
        loss = "".join(text for role, text in own if role == "assistant")
        assert row.n_turns == len(own)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_empty_table(spark):
    assert chat.formatted_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
