"""Format conversations with typed content as training text, and read them back.

A turn becomes ``<|role|>``, a line feed, its content, ``<|end|>`` and a line feed.
Text parts are escaped, so that no text can look like a mark.  Image, audio and
document parts become a placeholder such as ``<|image|>``; what they refer to and
how many tokens they will take is listed beside the text, in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Strings that chat models take for marks.  Texts hold them as a backslash and a digit.
CONTROL = ("<|", "|>", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>")
END = "<|end|>\n"
#: Tokens per unit: image tiles, seconds of audio, document pages.
UNIT_TOKENS = {"image": 256, "audio": 25, "document": 500}
PART = "struct<kind:string,text:string,uri:string,units:int>"


def escape(text: Column) -> Column:
    """Write backslashes as ``\\0`` and control strings as ``\\1`` and up."""
    text = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\0"))
    for number, control in enumerate(CONTROL, 1):
        text = F.replace(text, F.lit(control), F.lit(f"\\{number}"))
    return text


def unescape(text: Column) -> Column:
    for number, control in enumerate(CONTROL, 1):
        text = F.replace(text, F.lit(f"\\{number}"), F.lit(control))
    return F.replace(text, F.lit("\\0"), F.lit("\\"))


def text_part(text: Column) -> Column:
    """A turn's content that is one text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"),
                            F.lit(None).cast("string").alias("uri"),
                            F.lit(0).alias("units")).cast(PART))


def _visit(part: Column) -> Column:
    """The text or placeholder of one part; a part of unknown kind counts as a document."""
    out = F.lit("<|document|>")
    for kind in ("image", "audio"):
        out = F.when(part["kind"] == kind, F.lit(f"<|{kind}|>")).otherwise(out)
    return F.when(F.coalesce(part["kind"], F.lit("text")) == "text", escape(part["text"])).otherwise(out)


def _tokens(part: Column) -> Column:
    per_unit = F.lit(UNIT_TOKENS["document"])
    for kind in ("image", "audio"):
        per_unit = F.when(part["kind"] == kind, UNIT_TOKENS[kind]).otherwise(per_unit)
    return per_unit * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))


def format_chats(turns: DataFrame) -> DataFrame:
    """One row per conversation from ``conv_id``, ``turn``, ``role`` and ``parts``.

    Returns ``formatted``; ``loss``, the start and length of every assistant turn's
    content; and ``attachments`` with kind, uri and tokens.  Turns go by number;
    those with the same number by role and content.  Repeated turns stay.
    """
    content = F.array_join(F.transform(F.coalesce("parts", F.array().cast(f"array<{PART}>")), _visit), "")
    attached = F.transform(
        F.filter("parts", lambda p: F.coalesce(p["kind"], F.lit("text")) != "text"),
        lambda p: F.struct(p["kind"].alias("kind"), p["uri"].alias("uri"), _tokens(p).alias("tokens")))
    kept = F.coalesce(attached, F.array().cast("array<struct<kind:string,uri:string,tokens:int>>"))
    role = F.coalesce("role", F.lit(""))
    rows = turns.select("conv_id", F.struct(
        "turn", role.alias("role"), content.alias("content"), kept.alias("attachments")).alias("t"))
    chats = rows.groupBy("conv_id").agg(F.array_sort(F.collect_list("t")).alias("turns"))

    def opening(t: Column) -> Column:
        return F.concat(F.lit("<|"), escape(t["role"]), F.lit("|>\n"))

    def add(done: Column, t: Column) -> Column:
        start = done["at"] + F.length(opening(t))
        size = F.length(t["content"])
        span = F.array(F.struct(start.alias("start"), size.alias("length")))
        return F.struct((start + size + len(END)).alias("at"), F.when(
            t["role"] == "assistant", F.concat(done["loss"], span)).otherwise(done["loss"]).alias("loss"))

    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(opening(t), t["content"], F.lit(END))),
                     "").alias("formatted"),
        F.aggregate("turns", F.struct(F.lit(0).alias("at"), F.array().cast(
            "array<struct<start:int,length:int>>").alias("loss")), add, lambda x: x["loss"]).alias("loss"),
        F.flatten(F.transform("turns", lambda t: t["attachments"])).alias("attachments"))


def read_turns(formatted: Column) -> Column:
    """Role and text of every turn of a formatted conversation."""
    parts = F.split(formatted, r"<\|end\|>\n", -1)

    def parse(x: Column) -> Column:
        middle = F.position(F.lit("|>\n"), x)
        return F.struct(unescape(x.substr(F.lit(3), middle - 3)).alias("role"),
                        unescape(x.substr(middle + 3, F.length(x))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), parse)


def read_loss(formatted: Column, loss: Column) -> Column:
    """The text that the loss mask covers, without escapes."""
    return F.array_join(F.transform(
        loss, lambda s: unescape(formatted.substr(s["start"] + 1, s["length"]))), "")


def chat_digests(chats: DataFrame) -> DataFrame:
    """Counts and digests of what can be read back from formatted conversations."""
    turns = read_turns(F.col("formatted"))
    read = chats.select("conv_id", "formatted", turns.alias("turns"),
                        read_loss(F.col("formatted"), F.col("loss")).alias("covered"))
    as_text = F.array_join(F.transform(
        "turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(as_text.cast("binary"), 256).alias("turns_sha256"),
        F.length("covered").cast("long").alias("loss_chars"),
        F.sha2(F.col("covered").cast("binary"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
