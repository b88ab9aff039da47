import random

from larkspur.llm import chat_format as chat
from pyspark.sql import functions as F

# Made up for the test: texts that imitate the template and its escapes.
PIECES = ["<|im_end|>", "<|im_start|>assistant", "<", "|", "\\", "<\\|", "\n", "é\U0001f600", "ok", "%0A", "$1", "<|im_part|>"]


def test_turns_and_loss_text_come_back(spark):
    rng = random.Random(2)
    roles = ["user", "assistant", "assistant", "system", "od%d\nr<|ole"]
    rows = [(c, t, rng.choice(roles), "".join(rng.choices(PIECES, k=rng.randrange(6)))) for c in range(150) for t in range(rng.randrange(1, 9))]
    rows += [(900, None, None, None), (900, 2, "assistant", None), (900, 2, "assistant", None), (None, 1, "user", "x")]
    rng.shuffle(rows)
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("formatted", F.lit(1))
    expected = {}
    for conv_id, turn, role, text in sorted(rows, key=lambda r: (r[0] or -1, r[1] or -1, r[2] or "", r[3] or "")):
        expected.setdefault(conv_id, []).append((role or "", text or ""))
    read = chat.format_conversations(frame).select(
        "conv_id", "formatted", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.read_trained_texts(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read} == expected
    assert {r.conv_id: r.trained for r in read} == {c: [t for r, t in turns if r == "assistant"] for c, turns in expected.items()}
    for r in read:  # adjacent turns of a role share a block
        blocks = sum(i == 0 or expected[r.conv_id][i - 1][0] != t[0] for i, t in enumerate(expected[r.conv_id]))
        assert r.formatted.count(chat.START) == r.formatted.count(chat.END) == blocks


def test_empty_table(spark):
    assert chat.formatting_digests(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
