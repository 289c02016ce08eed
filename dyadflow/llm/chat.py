"""Formats conversations as training text with Spark expressions only.

Turns are collected as structs, sorted, merged where one role speaks twice and
joined. Control strings inside texts are escaped, so the text reads back exactly.
Spans say which characters are the assistant's and count in the training loss.
Null texts and roles count as empty; repeated rows stay repeated turns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BODY, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"


def escape(text: Column) -> Column:
    """No escaped text holds ``<|``."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\p"))


def unescape(text: Column) -> Column:
    pieces = F.split(text, r"\\\\")
    return F.array_join(F.transform(pieces, lambda x: F.replace(x, F.lit("<\\p"), F.lit("<|"))), "\\")


def format_chats(turns: DataFrame) -> DataFrame:
    """(conv_id, formatted, loss_spans): one text per conversation.

    ``loss_spans`` holds (start, end) of every assistant text in ``formatted``, in
    characters from 0, the end excluded. Markers are outside."""
    t = F.struct("turn", escape(F.coalesce("role", F.lit(""))).alias("role"), escape(F.coalesce("text", F.lit(""))).alias("text"))
    df = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(t)).alias("t"))
    df = df.select("conv_id", F.expr(f"""transform(t, (x, i) -> struct(
        if(i > 0 and t[i - 1].role = x.role, '{PART}', concat('{START}', x.role, '{BODY}')) as head, x.text as text,
        if(coalesce(get(t, i + 1).role = x.role, false), '', '{END}') as tail, x.role = 'assistant' as loss))""").alias("t"))
    return df.select("conv_id", F.expr("array_join(transform(t, x -> concat(x.head, x.text, x.tail)), '')").alias("formatted"), F.expr("""aggregate(t,
        struct(0 as at, cast(array() as array<struct<start: int, end: int>>) as spans),
        (a, x) -> struct(a.at + length(x.head) + length(x.text) + length(x.tail) as at, if(x.loss, concat(a.spans, array(struct(
            a.at + length(x.head) as start, a.at + length(x.head) + length(x.text) as end))), a.spans) as spans),
        a -> a.spans)""").alias("loss_spans"))


def read_back(chats: DataFrame) -> DataFrame:
    """Add ``turns``: the (role, text) structs that the formatted text holds."""
    blocks = F.filter(F.split("formatted", r"<\|turn\|>"), lambda x: x != "")
    def parts(b):
        role, body = F.split(b, r"<\|text\|>")[0], F.split(b, r"<\|text\|>")[1]
        return F.transform(F.split(F.replace(body, F.lit(END), F.lit("")), r"<\|part\|>"), lambda x: F.struct(unescape(role).alias("role"), unescape(x).alias("text")))
    return chats.withColumn("turns", F.flatten(F.transform(blocks, parts)))


def chat_digests(turns: DataFrame) -> DataFrame:
    """What the formatted text of each conversation holds, and what its loss spans cover."""
    df = read_back(format_chats(turns))
    said = F.array_join(F.transform("turns", lambda x: F.concat(x.role, F.lit("\n"), x.text, F.lit("\n"))), "")
    df = df.withColumn("_loss", F.array_join(F.transform("loss_spans", lambda s: unescape(F.substring("formatted", s.start + 1, s.end - s.start))), ""))
    return df.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
                     F.length("_loss").cast("long").alias("loss_chars"), F.sha2(F.col("_loss").cast("binary"), 256).alias("loss_sha256"),
                     F.length("formatted").cast("long").alias("formatted_chars"))
