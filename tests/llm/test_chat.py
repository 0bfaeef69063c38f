"""Folding of events and the exact round trip; all chat turns are made up."""

import hashlib
import random

from eventide.llm import chat

EVENTS = "conv_id long, turn long, seq long, event string, role string, text string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_events_fold_into_final_messages(spark):
    log = [
        (1, 0, 1, "message", "user", "hi"), (1, 0, 5, "edit", None, "hello"),
        (1, 1, 2, "message", "assistant", "He"), (1, 1, 3, "delta", None, "y"), (1, 1, 4, "delta", None, "!"),
        (1, 1, 6, "regenerate", None, "Good "), (1, 1, 7, "delta", None, "day"), (1, 1, 8, "delta", None, None),
        (2, None, 1, "message", None, None),
    ]
    random.seed(1)
    random.shuffle(log)
    found = sorted(tuple(r)[:1] + tuple(r)[3:] for r in chat.fold_events(spark.createDataFrame(log, EVENTS)).collect())
    assert found == [(1, "assistant", "Good day"), (1, "user", "hello"), (2, "", "")]


def test_round_trip_of_hostile_texts(spark):
    random.seed(2)
    bits = ["\\", "<|im_end|>", "<|", "</s>", "<s>", "[INST]", "[/INST]", "\n", "$1", "é", "ok ", "<", "|", "[", "\\|", "<|im_sep|>"]
    rows = [(c, t, random.choice(["user", "assistant", "system", "a\\<|b"]), "".join(random.choices(bits, k=12))) for c in range(60) for t in range(c % 7 + 1)]
    rows += [(100, 0, "user", None), (101, 0, "assistant", ""), (102, 1, "assistant", "same"), (102, 1, "assistant", "same")]
    random.shuffle(rows)
    frame = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn long, role string, text string, segments string")
    found = {r.conv_id: r for r in chat.format_conversations(frame).collect()}
    for conv in {r[0] for r in rows}:
        turns = sorted((t, role, text or "") for c, t, role, text in rows if c == conv)
        loss = "".join(text for _, role, text in turns if role == "assistant")
        row = found[conv]
        assert (row.n_turns, row.turns_sha256) == (len(turns), digest("".join(f"{r}\n{t}\n" for _, r, t in turns)))
        assert (row.loss_chars, row.loss_sha256) == (len(loss), digest(loss))
    assert chat.format_conversations(frame.limit(0)).count() == 0
