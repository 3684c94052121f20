"""Chat formatting: conversations of typed content parts become one training text with a loss mask.

A turn's content is a list of parts (text, image, audio, document). A visitor with
one method per part type flattens them in order: text parts are escaped, the others
become placeholders, recorded as attachment references with the number of tokens
they expand to. Turns are joined by a template whose control strings all start with
``<|``; inside texts every ``<`` is escaped, so no text can imitate a control string,
not even in pieces that only adjacent parts put together,
and :func:`read_back` recovers every turn exactly.

Defined results: null roles, texts and contents count as empty. Turns are ordered by
turn number, then role and content, so repeated turns stay and ties have one order.
Rows with a null conversation id form one conversation. Extra columns are ignored.
An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"
TRAINED_ROLE = "assistant"

#: A content part: ``text`` for text parts, ``ref`` for the others; ``units`` is the part's size as its type counts it.
PART_TYPE = "struct<type:string,text:string,ref:string,units:bigint>"
CONTENT_TYPE = f"array<{PART_TYPE}>"


def escape(text: Column) -> Column:
    """Put a backslash after every ``<``, reversibly, so that no ``<|`` can arise in ``text`` or where it is joined."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<"), F.lit("<\\"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<")), F.lit("\\\\"), F.lit("\\"))


class PartVisitor:
    """Turns each part type into its place in the text and its number of tokens.

    Subclass it to change the placeholders or token counts of a model family.
    """

    tokens_per_image_tile = 256
    tokens_per_audio_second = 25
    tokens_per_document_page = 512

    def text(self, part: Column) -> tuple[Column, Column]:
        return escape(part["text"]), F.lit(0).cast("long")

    def image(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|image|>"), self.size(part, self.tokens_per_image_tile)

    def audio(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|audio|>"), self.size(part, self.tokens_per_audio_second)

    def document(self, part: Column) -> tuple[Column, Column]:
        return F.lit("<|document|>"), self.size(part, self.tokens_per_document_page)

    @staticmethod
    def size(part: Column, tokens: int) -> Column:
        return F.coalesce(part["units"], F.lit(1).cast("long")) * tokens

    def visit(self, part: Column) -> Column:
        """(shown, tokens, type, ref) of one part; parts of unknown type read as text."""
        shown, tokens = self.text(part)
        for name in ("image", "audio", "document"):
            placeholder, count = getattr(self, name)(part)
            here = F.coalesce(part["type"] == name, F.lit(False))
            shown, tokens = F.when(here, placeholder).otherwise(shown), F.when(here, count).otherwise(tokens)
        return F.struct(shown.alias("shown"), tokens.alias("tokens"), part["type"].alias("type"), part["ref"].alias("ref"))


def text_content(text: Column) -> Column:
    """The content of a turn that is one text."""
    return F.array(F.struct(F.lit("text"), text, F.lit(None), F.lit(None))).cast(CONTENT_TYPE)


def format_chats(turns: DataFrame, visitor: PartVisitor | None = None) -> DataFrame:
    """One row per ``conv_id`` from rows of ``conv_id``, ``turn``, ``role`` and ``content``.

    ``formatted`` is the text, ``loss_spans`` the code point ranges (start, end
    exclusive) of the assistant's bodies in it, ``attachments`` the other parts in
    order with their turn, and ``attachment_tokens`` what they expand to in all.
    Escaping and flattening happen before the shuffle; only the joining of a
    conversation's turns happens in one place, as its text is one value.
    """
    visitor = visitor or PartVisitor()
    parts = F.transform(F.coalesce("content", F.array().cast(CONTENT_TYPE)), visitor.visit)
    flat = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts")).select(
        "conv_id",
        F.struct(
            "turn", "role",
            F.concat(F.lit(TURN), escape(F.col("role")), F.lit(BODY)).alias("head"),
            F.array_join(F.col("parts.shown"), "").alias("body"),
            F.filter("parts", lambda p: p["type"].isin("image", "audio", "document")).alias("attached"),
        ).alias("turn"),
    )
    chats = flat.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(acc: Column, t: Column) -> Column:
        start = acc["at"] + F.length(t["head"])
        end = start + F.length(t["body"])
        span = F.struct(start.alias("start"), end.alias("end"))
        return F.struct(
            (end + len(END)).alias("at"),
            F.when(t["role"] == TRAINED_ROLE, F.array_append(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"),
        )

    loss = F.aggregate("turns", F.struct(F.lit(0).alias("at"), empty.alias("spans")), step, lambda acc: acc["spans"])
    attached = F.flatten(F.transform("turns", lambda t: F.transform(
        t["attached"], lambda p: F.struct(t["turn"].alias("turn"), p["type"].alias("type"), p["ref"].alias("ref"), p["tokens"].alias("tokens")))))
    return chats.select(
        "conv_id",
        F.array_join(F.transform("turns", lambda t: F.concat(t["head"], t["body"], F.lit(END))), "").alias("formatted"),
        loss.alias("loss_spans"),
        attached.alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda a, p: a + p["tokens"]))


def read_back(formatted: Column) -> Column:
    """The turns of a formatted text: an array of (role, text), unescaped."""
    pieces = F.filter(F.split(formatted, r"<\|turn\|>"), lambda p: p != "")

    def turn(piece: Column) -> Column:
        halves = F.split(piece, r"<\|body\|>")
        body = F.length(halves[1]) - len(END)
        return F.struct(unescape(halves[0]).alias("role"), unescape(F.substring(halves[1], 1, body)).alias("text"))

    return F.transform(pieces, turn)


def trained_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(
        F.transform(loss_spans, lambda s: unescape(F.substring(formatted, s["start"] + 1, s["end"] - s["start"]))), ""
    )


def digest_chats(chats: DataFrame) -> DataFrame:
    """Per conversation, sizes and digests of what the formatted text and its loss mask hold."""
    parsed = chats.select("*", read_back(F.col("formatted")).alias("turns"),
                          trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return parsed.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        F.size("attachments").cast("long").alias("n_attachments"), "attachment_tokens",
    )
