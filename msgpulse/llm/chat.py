"""Chat transcripts as one training text per conversation, built from Spark expressions only.

A transcript is a row of blocks.  Each block is a speaker's header, the speaker's
texts in order, and an end mark:

    ### user: first text</turn>
    ### assistant: an answer</part>and its second text</turn>

Adjacent turns of one role share a block, their texts parted by </part>.  Inside
texts and roles the marks are written as short codes, so a text that contains a
mark can neither end its turn nor start another one, and reading the transcript
back gives the exact texts.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

HEAD, COLON, PART, END = "### ", ": ", "</part>", "</turn>\n"
#: What is written for the backslash and for each mark inside a text; the backslash comes first.
CODES = (("\\", "\\0"), ("</turn>", "\\1"), ("</part>", "\\2"), ("### ", "\\3"))
#: Roles also end at the colon.
ROLE_CODES = (*CODES, (":", "\\4"))


def escaped(text: Column, codes=CODES) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c[0]), F.lit(c[1])), codes, text)


def unescaped(text: Column, codes=CODES) -> Column:
    return reduce(lambda t, c: F.replace(t, F.lit(c[1]), F.lit(c[0])), reversed(codes), text)


def format_conversations(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                         text_col: str = "text", trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``segments``.

    ``segments`` are the pieces of ``formatted`` in order, each with ``in_loss``:
    true for the texts of ``trained_role``, false for everything else, marks included.

    Turns are ordered by number, nulls first, then by role and text.  A null role
    or text counts as empty; repeated rows stay.  Turns without a conversation id
    form one conversation with a null id.  An empty table gives an empty result."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    sorted_turns = turns.groupBy(F.col(id_col)).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    numbers = F.sequence(F.lit(1), F.size("turns"))
    # Where each run of turns of the same role starts, and where the next one does.
    starts = F.filter(numbers, lambda i: (i == 1) | (F.get("turns", i - 1)["role"] != F.get("turns", i - 2)["role"]))
    runs = sorted_turns.withColumn("starts", starts).withColumn("ends", F.concat(F.slice("starts", 2, F.size("starts")), F.array(F.size("turns") + 1)))

    def piece(text: Column, in_loss: Column | None = None) -> Column:
        return F.struct(text.alias("text"), (F.lit(False) if in_loss is None else in_loss).alias("in_loss"))

    def block(run: Column) -> Column:
        texts = F.slice("turns", run["starts"], run["ends"] - run["starts"])
        role = F.get("turns", run["starts"] - 1)["role"]
        inner = F.flatten(F.transform(texts, lambda t, i: F.array(
            piece(F.when(i == 0, F.concat(F.lit(HEAD), escaped(role, ROLE_CODES), F.lit(COLON))).otherwise(PART)),
            piece(escaped(t["text"]), role == trained_role))))
        return F.concat(inner, F.array(piece(F.lit(END))))

    merged = runs.select(id_col, F.flatten(F.transform(F.arrays_zip("starts", "ends"), block)).alias("segments"))
    return merged.select(id_col, F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def read_turns(formatted: Column) -> Column:
    """The turns of a transcript, as an array of (role, text)."""
    blocks = F.filter(F.split(formatted, r"</turn>\n"), lambda b: b != "")

    def turns(written: Column) -> Column:
        role = F.substring_index(written, ":", 1)
        texts = F.split(F.substr(written, F.length(role) + F.lit(len(COLON) + 1)), PART)
        return F.transform(texts, lambda t: F.struct(
            unescaped(F.substr(role, F.lit(len(HEAD) + 1)), ROLE_CODES).alias("role"), unescaped(t).alias("text")))

    return F.flatten(F.transform(blocks, turns))


def read_trained(segments: Column) -> Column:
    """All text that counts towards the loss, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s["in_loss"]), lambda s: unescaped(s["text"])), "")
