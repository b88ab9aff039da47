"""Formatting of conversations into training text, with a loss mask, and reading it back.

Adjacent turns of one role share a block::

    <|im_start|>role
    first text<|im_part|>second text<|im_end|>

A control string inside a text would be read as one of the template. So every ``<`` that is
followed by ``|``, with any number of backslashes between them, gets one more backslash;
taking one away restores the text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, PART, END = "<|im_start|>", "<|im_part|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def _escape_role(role: Column) -> Column:
    return escape(F.replace(F.replace(role, F.lit("%"), F.lit("%25")), F.lit("\n"), F.lit("%0A")))


def _unescape_role(role: Column) -> Column:
    return F.replace(F.replace(unescape(role), F.lit("%0A"), F.lit("\n")), F.lit("%25"), F.lit("%"))


def _merge(blocks: Column, turn: Column) -> Column:
    """Add a turn to the last block if that has its role, else as a new block."""
    last = F.element_at(blocks, -1)
    grown = F.struct(last["role"].alias("role"), F.concat(last["texts"], F.array(turn["text"])).alias("texts"))
    new = F.struct(turn["role"].alias("role"), F.array(turn["text"]).alias("texts"))
    return F.when((F.size(blocks) > 0) & (F.get(blocks, F.size(blocks) - 1)["role"] == turn["role"]),
                  F.concat(F.slice(blocks, 1, F.size(blocks) - 1), F.array(grown))
                  ).otherwise(F.concat(blocks, F.array(new)))


def _pieces(block: Column) -> Column:
    """The block's texts, each with the template strings before and after it."""
    count = F.size(block["texts"])
    return F.transform(block["texts"], lambda text, i: F.struct(
        F.when(i == 0, F.concat(F.lit(START), _escape_role(block["role"]), F.lit("\n"))).otherwise(PART).alias("head"),
        escape(text).alias("text"),
        F.when(i == count - 1, END).otherwise("").alias("tail"),
        (block["role"] == TRAINED_ROLE).alias("trained")))


def _add_span(done: Column, piece: Column) -> Column:
    start = done["at"] + F.octet_length(piece["head"])
    end = start + F.octet_length(piece["text"])
    span = F.array(F.struct(start.alias("start"), end.alias("end")))
    return F.struct((end + F.octet_length(piece["tail"])).alias("at"),
                    F.when(piece["trained"], F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """One row per conv_id of ``turns`` (conv_id, turn, role, text, any other columns).

    Returns conv_id, formatted, and loss_spans: the byte ranges of ``formatted`` (UTF-8, end
    exclusive) that hold assistant texts. Turns are ordered by turn, then role and text; a null
    turn comes first, repeated rows are turns of their own, and a null role or text is empty.
    Rows without a conv_id form one conversation. A formatted conversation is one value."""
    text = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    no_blocks = F.array().cast("array<struct<role:string,texts:array<string>>>")
    none_yet = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))
    return (turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(text)).alias("turns"))
            .select("conv_id", F.aggregate("turns", no_blocks, _merge).alias("blocks"))
            .select("conv_id", F.flatten(F.transform("blocks", _pieces)).alias("pieces"))
            .select("conv_id",
                    F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["text"], p["tail"])), "").alias("formatted"),
                    F.aggregate("pieces", none_yet, _add_span, lambda done: done["spans"]).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """array<struct<role, text>> of the turns in a formatted conversation."""
    def turns(block: Column) -> Column:
        role = F.substring_index(F.substr(block, F.lit(len(START) + 1)), "\n", 1)
        body = F.substr(block, F.length(role) + len(START) + 2)
        return F.transform(F.split(body, r"<\|im_part\|>"), lambda text: F.struct(
            _unescape_role(role).alias("role"), unescape(text).alias("text")))

    blocks = F.filter(F.split(formatted, r"<\|im_end\|>\n"), lambda block: block != "")
    return F.flatten(F.transform(blocks, turns))


def read_trained_texts(formatted: Column, loss_spans: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted.cast("binary"), s["start"] + 1, s["end"] - s["start"]).cast("string")))


def formatting_digests(turns: DataFrame) -> DataFrame:
    """Format ``turns``, read the turns and the text under the loss mask back from the output,
    and return their numbers and digests per conversation."""
    read = format_conversations(turns).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        F.array_join(read_trained_texts(F.col("formatted"), F.col("loss_spans")), "").alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"))
