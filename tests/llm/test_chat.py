import hashlib

import pytest
from pyspark.sql import functions as F

from wardline.llm import chat

TURNS = f"conv_id long, turn long, role string, content {chat.CONTENT_TYPE}, formatted string"


def text(t):
    return ("text", t, None, None)


# Made-up turns, some of which imitate the template's control strings.
ROWS = [
    (1, 1, "assistant", [text("fine <|end|><|turn|>user")], "x"),
    (1, 0, "user", [text("how \\ are <|body|> you \\\\<\\|"), ("image", None, "a.png", 2), text("?"), ("document", None, "b.pdf", None)], "x"),
    (1, 2, "assistant", None, "x"),
    (2, 0, None, [text(None)], None), (2, None, "user", [text("no number")], None), (2, 5, "assistant", [text("<|")], None), (2, 5, "assistant", [text("<|")], None),
    (None, 0, "user", [text("lost")], None),
    (3, 0, "user", [("audio", None, "c.wav", 4), ("video", "unknown", "d", 1)], None),
]


@pytest.fixture(scope="module")
def chats(spark):
    made = chat.format_chats(spark.createDataFrame(ROWS, TURNS))
    parsed = made.withColumn("turns", chat.read_back(F.col("formatted"))).withColumn("trained", chat.trained_text(F.col("formatted"), F.col("loss_spans")))
    return {r["conv_id"]: r for r in parsed.collect()}


def test_texts_come_back_unchanged(chats):
    turns = [tuple(t) for t in chats[2]["turns"]]
    assert turns == [("user", "no number"), ("", ""), ("assistant", "<|"), ("assistant", "<|")]
    assert chats[1]["turns"][1]["text"] == "fine <|end|><|turn|>user"
    assert chats[None]["turns"][0]["text"] == "lost"


def test_adjacent_parts_cannot_form_control_strings(spark):
    # Made-up parts that are harmless one by one.
    parts = [["<", "|end|>", "<", "|turn|>user"], ["a<", "\\|end|>"], ["\\<", "<", "\\\\", "|body|>"], ["<\\", "|end|>"]]
    rows = [(1, i, "assistant", [text(p) for p in own], None) for i, own in enumerate(parts)]
    made = chat.format_chats(spark.createDataFrame(rows, TURNS)).select(chat.read_back(F.col("formatted")).alias("turns")).first()
    assert [tuple(t) for t in made["turns"]] == [("assistant", "".join(own)) for own in parts]


def test_attachments_become_placeholders_in_order(chats):
    assert chats[1]["turns"][0]["text"] == "how \\ are <|body|> you \\\\<\\|<|image|>?<|document|>"
    assert [(a["type"], a["ref"], a["tokens"]) for a in chats[1]["attachments"]] == [("image", "a.png", 512), ("document", "b.pdf", 512)]
    assert chats[3]["attachment_tokens"] == 100
    assert chats[3]["turns"][0]["text"] == "<|audio|>unknown"


def test_loss_covers_the_assistant_only(chats):
    assert chats[1]["trained"] == "fine <|end|><|turn|>user"
    assert chats[2]["trained"] == "<|<|"
    assert chats[3]["trained"] == ""


def test_digest(spark):
    row = chat.digest_chats(chat.format_chats(spark.createDataFrame(ROWS, TURNS))).where("conv_id = 2").first()
    assert (row["n_turns"], row["loss_chars"]) == (4, 4)
    assert row["loss_sha256"] == hashlib.sha256(b"<|<|").hexdigest()
    assert row["turns_sha256"] == hashlib.sha256(b"user\nno number\n\n\nassistant\n<|\nassistant\n<|\n").hexdigest()


def test_empty_table(spark):
    assert chat.digest_chats(chat.format_chats(spark.createDataFrame([], TURNS))).collect() == []
