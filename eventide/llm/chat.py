"""Conversations rebuilt from an event log and written in a chat template, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, MIDDLE, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Openings of strings that chat templates give a meaning: <|...|>, <s>, </s>, [INST], [/INST].
CONTROL = r"(<)(\||/?s>)|(\[)(/?INST\])"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """The text without control strings: a backslash splits each, and backslashes are doubled."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), CONTROL, r"$1$3\\$2$4")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages from a log with conv_id, turn, seq, event, role and text.

    In order of ``seq``, an event ``message`` opens a message of its turn, ``delta`` appends to it, and ``edit`` or
    ``regenerate`` replaces what it held so far; later deltas then append to that. Ties in ``seq`` are ordered by role
    and text. Repeated ``message`` rows are messages of their own. Returns conv_id, turn, number (of the message within
    its turn), role (the last one given) and text; null roles and texts are empty.
    """
    log = events.select("conv_id", "turn", "seq", "event", "role", F.coalesce("text", F.lit("")).alias("text"))
    so_far = Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text").rowsBetween(Window.unboundedPreceding, 0)
    versions = log.select(
        "*",
        F.row_number().over(Window.partitionBy("conv_id", "turn").orderBy("seq", "role", "text")).alias("step"),
        F.sum((F.col("event") == "message").cast("int")).over(so_far).alias("number"),
        F.sum((F.col("event") != "delta").cast("int")).over(so_far).alias("version"),
    )
    parts = F.sort_array(F.collect_list(F.struct("step", "version", "text")))
    return versions.groupBy("conv_id", "turn", "number").agg(
        F.coalesce(F.max_by("role", F.when(F.col("role").isNotNull(), F.col("step"))), F.lit("")).alias("role"),
        F.max("version").alias("last"),
        parts.alias("parts"),
    ).select("conv_id", "turn", "number", "role", F.expr("array_join(transform(filter(parts, p -> p.version = last), p -> p.text), '')").alias("text"))


def render(messages: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and ``segments``, whose texts in order are the formatted conversation.

    Messages follow each other by turn (null first) and number. ``trained`` marks the segments under the loss mask:
    the texts of the assistant, without their marks. Roles and texts are escaped. A conversation is one row, so its
    messages meet in one task.
    """
    turns = F.sort_array(F.collect_list(F.struct("turn", "number", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))))
    return messages.groupBy("conv_id").agg(turns.alias("turns")).select(
        "conv_id",
        F.expr(f"""flatten(transform(turns, t -> array(
            named_struct('text', concat('{START}', t.role, '{MIDDLE}'), 'trained', false),
            named_struct('text', t.text, 'trained', t.role = '{TRAINED_ROLE}'),
            named_struct('text', '{END}', 'trained', false))))""").alias("segments"),
    )


def read_back(rendered: DataFrame) -> DataFrame:
    """Counts and digests of the conversations, taken from their formatted form."""
    parts = rendered.select(
        "conv_id",
        F.expr("array_join(transform(segments, s -> s.text), '')").alias("formatted"),
        unescape(F.expr("array_join(transform(filter(segments, s -> s.trained), s -> s.text), '')")).alias("loss"),
    )
    lines = F.col("formatted")
    for mark, plain in ((START, ""), (MIDDLE, "\n"), (END, "\n")):
        lines = F.replace(lines, F.lit(mark), F.lit(plain))
    return parts.select(
        "conv_id",
        (F.size(F.split("formatted", START.replace("|", r"\|"))) - 1).cast("long").alias("n_turns"),
        F.sha2(unescape(lines), 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format a table of whole messages (conv_id, turn, role, text) and return the digests of what was written.

    Each row is one message. Null roles and texts are empty, equal turns are ordered by role and text, other columns
    are ignored.
    """
    events = conversations.select("conv_id", "turn", F.lit(0).alias("seq"), F.lit("message").alias("event"), "role", "text")
    return read_back(render(fold_events(events)))
