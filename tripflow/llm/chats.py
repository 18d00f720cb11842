r"""Chat formatting that can be read back.

A turn is written as ``<|role|>``, a line break, its text and ``<|end|>``.  Each
turn is parsed again right after it is written.  If role and text don't come
back as they were, because the text itself holds such marks, the turn is written
in escaped form, ``<|=role|>``, in which ``|`` and the escape sign ``\`` are
replaced, so no mark can be left.  Everything is built-in column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

END = "<|end|>"
TRAINED_ROLE = "assistant"

_TURN = r"(?s)<\|(=?)(.*?)\|>\n(.*?)<\|end\|>"


def _escaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\e")), F.lit("|"), F.lit("\\p"))


def _plain(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\p"), F.lit("|")), F.lit("\\e"), F.lit("\\"))


def _written(role: Column, text: Column, mark: str = "") -> Column:
    return F.concat(F.lit(f"<|{mark}"), role, F.lit("|>\n"), text, F.lit(END))


def _part(turn: Column, group: int) -> Column:
    part = F.regexp_extract(turn, _TURN, group)
    return F.when(F.regexp_extract(turn, _TURN, 1) == "=", _plain(part)).otherwise(part)


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of role and text."""
    turns = F.regexp_extract_all(formatted, F.lit(_TURN), F.lit(0))
    return F.transform(turns, lambda t: F.struct(_part(t, 2).alias("role"), _part(t, 3).alias("text")))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row for each conversation: ``conv_id`` and ``formatted``.

    Turns are ordered by ``turn``, those without a number first; equal numbers
    by role and text, so the result doesn't depend on the order of rows.  A null
    role or text is empty, repeated rows are repeated turns, and rows without a
    ``conv_id`` form one conversation.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.select("conv_id", "turn", role.alias("role"), text.alias("text"))
    simple = _written(F.col("role"), F.col("text"))
    same = (F.regexp_extract(simple, _TURN, 0) == simple) & (_part(simple, 2) == F.col("role")) & (_part(simple, 3) == F.col("text"))
    turn = F.when(same, simple).otherwise(_written(_escaped(F.col("role")), _escaped(F.col("text")), "="))
    return rows.groupBy("conv_id").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("turn", "role", "text", turn.alias("written")))), lambda t: t["written"]), "").alias("formatted")
    )


def chat_report(turns: DataFrame) -> DataFrame:
    """Digests of what each formatted conversation gives when it is read back.

    ``loss_chars`` and ``loss_sha256`` cover what a model is trained on: the
    texts of the assistant.
    """
    back = format_chats(turns).withColumn("turns", parse_turns(F.col("formatted")))
    trained = F.array_join(F.transform(F.filter("turns", lambda t: t["role"] == TRAINED_ROLE), lambda t: t["text"]), "")
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    digest = lambda text: F.sha2(text.cast("binary"), 256)
    return back.withColumn("trained", trained).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), digest(every).alias("turns_sha256"),
        F.char_length("trained").cast("long").alias("loss_chars"), digest(F.col("trained")).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
