"""Chat formatting: every assistant reply as a training example of its own, with a loss mask."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The template's control strings. They all begin with ``<|`` and a letter.
START, BODY, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """The text with ``<||`` for ``<|``, so that it holds no control string. Null becomes empty."""
    return F.replace(F.coalesce(text.cast("string"), F.lit("")), F.lit("<|"), F.lit("<||"))


def unescape(text: Column) -> Column:
    return F.replace(text, F.lit("<||"), F.lit("<|"))


def expand_replies(conversations: DataFrame, id_col: str = "conv_id", turn_col: str = "turn",
                   role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One example per assistant turn: all turns up to it, formatted, with only its text trainable.

    Columns: the conversation's id; ``example``, counted from 0; ``text``; and ``loss_start`` and
    ``loss_end``, the code points of ``text`` that training learns from. Turns that follow the last
    reply come as one more example with an empty loss range, so no turn gets lost.

    Turns are ordered by number, nulls first; turns that share a number by role, then text, and
    repeated rows stay repeated turns. Null roles and texts count as empty. Rows of a null id form
    one conversation. Other columns are ignored, whatever their names. A conversation has to fit
    one row, as its last example does; nothing else is gathered.
    """
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"),
                    F.coalesce(text_col, F.lit("")).alias("text"))
    gathered = (conversations.select(F.col(id_col).alias("id"), turn.alias("turn"))
                .groupBy("id").agg(F.sort_array(F.collect_list("turn")).alias("turns")))
    heads = F.transform("turns", lambda t: F.concat(F.lit(START), escape(t.role), F.lit(BODY)))
    bodies = F.transform("turns", lambda t: escape(t.text))
    cut = gathered.select("id", "turns", heads.alias("heads"), bodies.alias("bodies"))
    full = F.zip_with("heads", "bodies", lambda head, body: F.concat(head, body, F.lit(END)))
    ends = F.filter(F.transform("turns", lambda t, i: F.when((t.role == "assistant") | (i == F.size("turns") - 1), i)),
                    lambda i: i.isNotNull())
    examples = (cut.select("id", "turns", "heads", "bodies", full.alias("full"), ends.alias("ends"))
                .select("*", F.posexplode("ends").alias("example", "last")))
    before = F.concat(F.array_join(F.slice("full", 1, F.col("last")), ""), F.col("heads")[F.col("last")])
    body = F.col("bodies")[F.col("last")]
    learns = F.col("turns")[F.col("last")].role == "assistant"
    return (examples.select("id", "example", before.alias("before"), body.alias("body"), learns.alias("learns"))
            .select(F.col("id").alias(id_col), "example", F.concat("before", "body", F.lit(END)).alias("text"),
                    F.char_length("before").cast("long").alias("loss_start"),
                    (F.char_length("before") + F.when(F.col("learns"), F.char_length("body")).otherwise(0))
                    .cast("long").alias("loss_end")))


def read_back(examples: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """Per conversation, what its examples say: the number of turns, digests of all turns and of all
    trainable text, both unescaped, and the characters in each example together.

    The turns come from the longest example, the trainable text from each example's loss range."""
    learnt = unescape(F.expr("substring(text, int(loss_start) + 1, int(loss_end - loss_start))"))
    told = (examples.select(F.col(id_col).alias("id"), "example", "text", learnt.alias("learnt"))
            .groupBy("id").agg(F.max_by("text", "example").alias("longest"),
                               F.sort_array(F.collect_list(F.struct("example", "learnt"))).alias("learnt"),
                               F.sum(F.char_length("text")).alias("formatted_chars")))
    marked = F.split("longest", r"<\|im_end\|>")
    turns = F.transform(F.slice(marked, 1, F.size(marked) - 1), lambda t: F.concat(
        unescape(F.substring_index(F.substr(t, F.lit(len(START) + 1)), BODY, 1)), F.lit("\n"),
        unescape(F.substring_index(t, BODY, -1)), F.lit("\n")))
    loss = F.array_join(F.transform("learnt", lambda x: x.learnt), "")
    return told.select("id", turns.alias("turns"), loss.alias("loss"), "formatted_chars").select(
        F.col("id").alias(id_col), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join("turns", ""), 256).alias("turns_sha256"),
        F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("formatted_chars").cast("long"))
