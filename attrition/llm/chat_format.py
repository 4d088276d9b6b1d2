"""Chat formatting of typed content parts.

A message's content is a list of parts: text, images, audio and documents.
Formatting visits the parts in order: texts are escaped and kept, every other
part becomes one placeholder, and its reference and token count are recorded.
Everything is column expressions, so whole conversations are formatted inside
Spark's generated code.

The format of a turn is ``<|role|>`` + body + ``<|end|>``, and a placeholder is
``<|image:0|>`` with the part's number in its conversation. The control strings
all begin with ``<|``. In texts and roles a ``<`` that stands before any number
of backslashes and a ``|`` gets one more backslash; removing that one restores
the text exactly. In roles, ``|>`` is escaped in the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE, END = "<|", "|>", "<|end|>"
#: Tokens that one attachment of each kind takes in the model's input, unless the part has its own count.
PART_TOKENS = {"image": 576, "audio": 750, "document": 1024}
PART_TYPE = "struct<kind:string,text:string,ref:string,tokens:int>"


def escaped(text: Column) -> Column:
    """Text that holds no control string."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The inverse of :func:`escaped`."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def _escaped_role(role: Column) -> Column:
    return F.regexp_replace(escaped(role), r"\|(\\*)>", r"|\\$1>")


def _unescaped_role(role: Column) -> Column:
    return unescaped(F.regexp_replace(role, r"\|\\(\\*)>", r"|$1>"))


def text_part(text: Column) -> Column:
    """A text as a message's only content part."""
    return F.array(
        F.struct(
            F.lit("text").alias("kind"),
            text.alias("text"),
            F.lit(None).cast("string").alias("ref"),
            F.lit(None).cast("int").alias("tokens"),
        )
    )


def _tokens(part: Column) -> Column:
    count = F.lit(0)
    for kind, tokens in PART_TOKENS.items():
        count = F.when(part.kind == kind, tokens).otherwise(count)
    return F.coalesce(part.tokens, count)


def format_conversations(
    messages: DataFrame,
    conversation: str = "conv_id",
    turn: str = "turn",
    role: str = "role",
    parts: str = "parts",
    trained_role: str = "assistant",
) -> DataFrame:
    """Format each conversation; returns one row with the text and what a trainer needs beside it.

    * ``formatted``: all turns in ascending order of ``turn``; ties are ordered by role and content.
    * ``turns``: per turn its ``role``, the ``start`` and ``length`` of its
      body in ``formatted`` (from 0, in code points), and whether it is
      trained on (``loss``). The markers around a body are never trained on.
    * ``attachments``: ``ref``, ``kind`` and ``tokens`` of every part that is no text, in order.
    * ``attachment_tokens``: their token counts, summed.

    A null role, text or list of parts counts as empty, and a null part is
    left out. A part of unknown kind is kept as an attachment of 0 tokens
    unless it has a count. Rows without a conversation id form one
    conversation. A conversation is one row, so it must fit in one.
    """
    known = F.filter(F.coalesce(F.col(parts), F.array().cast(f"array<{PART_TYPE}>")), lambda p: p.isNotNull())
    is_text = lambda p: F.coalesce(p.kind, F.lit("text")) == "text"
    clean = lambda c: F.coalesce(c, F.lit(""))
    message = F.struct(
        F.col(turn).alias("turn"), clean(F.col(role)).alias("role"), known.cast(f"array<{PART_TYPE}>").alias("parts")
    )
    whole = messages.groupBy(F.col(conversation)).agg(F.sort_array(F.collect_list(message)).alias("messages"))
    files = F.flatten(F.transform("messages", lambda m: F.filter(m.parts, lambda p: ~is_text(p))))
    whole = whole.withColumn("files", files)

    # The number of attachments before each message numbers its placeholders.
    before = F.transform(
        "messages",
        lambda m, i: F.aggregate(
            F.slice("messages", F.lit(1), i),
            F.lit(0),
            lambda n, earlier: n + F.size(F.filter(earlier.parts, lambda p: ~is_text(p))),
        ),
    )

    def body(m: Column, i: Column) -> Column:
        def visit(done: Column, p: Column) -> Column:
            mark = F.concat(F.lit(OPEN), escaped(clean(p.kind)), F.lit(":"), done.next.cast("string"), F.lit(CLOSE))
            # Two texts in a row can form a control string where they meet.
            meet = done.out.rlike(r"<\\*\z") & clean(p.text).rlike(r"\A\\*\|")
            said = F.concat(F.when(meet, "\\").otherwise(""), escaped(clean(p.text)))
            return F.struct(
                F.concat(done.out, F.when(is_text(p), said).otherwise(mark)).alias("out"),
                (done.next + F.when(is_text(p), 0).otherwise(1)).alias("next"),
            )

        start = F.struct(F.lit("").alias("out"), F.col("before")[i].alias("next"))
        one_text = (F.size(m.parts) == 1) & is_text(F.get(m.parts, F.lit(0)))
        return F.when(one_text, escaped(clean(F.get(m.parts, F.lit(0)).text))).otherwise(
            F.aggregate(m.parts, start, visit, lambda done: done.out)
        )

    named = F.when(F.size("files") == 0, F.transform("messages", lambda m: F.lit(0))).otherwise(before)
    written = F.transform(
        "messages",
        lambda m, i: F.struct(
            m.role.alias("role"),
            F.concat(F.lit(OPEN), _escaped_role(m.role), F.lit(CLOSE)).alias("head"),
            body(m, i).alias("body"),
        ),
    )
    whole = whole.withColumn("before", named).withColumn("written", written)
    spans = F.aggregate(
        "written",
        F.struct(
            F.lit(0).cast("long").alias("at"),
            F.array().cast("array<struct<role:string,start:long,length:long,loss:boolean>>").alias("turns"),
        ),
        lambda done, t: F.struct(
            (done.at + F.length(t.head) + F.length(t.body) + len(END)).alias("at"),
            F.concat(
                done.turns,
                F.array(
                    F.struct(
                        t.role.alias("role"),
                        (done.at + F.length(t.head)).alias("start"),
                        F.length(t.body).cast("long").alias("length"),
                        (t.role == trained_role).alias("loss"),
                    )
                ),
            ).alias("turns"),
        ),
        lambda done: done.turns,
    )
    attachments = F.transform("files", lambda p: F.struct(p.ref.alias("ref"), p.kind.alias("kind"), _tokens(p).alias("tokens")))
    return whole.select(
        F.col(conversation),
        F.concat_ws("", F.transform("written", lambda t: F.concat(t.head, t.body, F.lit(END)))).alias("formatted"),
        spans.alias("turns"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a.tokens).alias("attachment_tokens"),
    )


def read_turns(formatted: DataFrame) -> DataFrame:
    """Add ``read``: role, text and loss flag of every turn, read back from ``formatted`` alone.

    Placeholders stay as they are. The loss flag comes from ``turns``.
    """
    pieces = F.slice(F.split("formatted", r"<\|end\|>"), F.lit(1), F.size("turns"))
    read = F.transform(
        pieces,
        lambda p, i: F.struct(
            _unescaped_role(F.substring_index(F.substr(p, F.lit(len(OPEN) + 1)), CLOSE, 1)).alias("role"),
            unescaped(F.substr(p, F.locate(CLOSE, p, 1) + len(CLOSE))).alias("text"),
            F.get(F.col("turns"), i).loss.alias("loss"),
        ),
    )
    return formatted.withColumn("read", read)


def conversation_digest(messages: DataFrame) -> DataFrame:
    """Format text conversations and digest what is read back from the result.

    ``messages`` has ``conv_id, turn, role, text``. The text under the loss
    mask is cut out of the formatted text by the recorded spans.
    """
    parts = messages.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = read_turns(format_conversations(parts))
    trained = F.transform(
        F.filter("turns", lambda t: t.loss),
        lambda t: unescaped(F.substr(F.col("formatted"), (t.start + 1).cast("int"), t.length.cast("int"))),
    )
    said = F.transform("read", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    loss = F.concat_ws("", trained)
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.encode(F.concat_ws("", said), "UTF-8"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"),
        F.sha2(F.encode(loss, "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
