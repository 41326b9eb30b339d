r"""Build one chat training example per assistant turn, with all earlier turns as context.

Each turn is formatted as ``<|im_start|>role\ntext<|im_end|>\n``. In roles and texts, backslashes
are doubled and ``<|`` is escaped as ``<\|``; a newline in a role is escaped as ``\n``. This stops
content from injecting a special token, and lets ``parse_turns`` recover the input exactly.

An example grows with the conversation history, so it is split into parts with a bounded number of
turns. No single row or task ever holds the whole of a long conversation. Most examples fit in one
part.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    inline,
    isnull,
    length,
    lit,
    md5,
    posexplode,
    replace,
    sequence,
    sort_array,
    struct,
    when,
)

from milepost.errors import InvalidRequestError
from milepost.llm.documents import store_step
from milepost.operators.ordering import with_row_number_and_lead

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"

_TURN_PATTERN = re.compile(
    f"{re.escape(TURN_START)}(.*?)\n(.*?){re.escape(TURN_END)}", re.DOTALL
)
_ESCAPE_PATTERN = re.compile(r"\\(.)")


def escape(content: Column) -> Column:
    """Escape backslashes and special tokens in the content. Null becomes an empty string."""
    escaped = replace(coalesce(content, lit("")), lit("\\"), lit("\\\\"))
    return replace(escaped, lit("<|"), lit("<\\|"))


def unescape(content: str) -> str:
    """Restore an escaped role or text to its original value."""
    return _ESCAPE_PATTERN.sub(
        lambda match: "\n" if match[1] == "n" else match[1], content
    )


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Parse a formatted example, or one part of it, into (role, text) pairs."""
    return [
        (unescape(role), unescape(text))
        for role, text in _TURN_PATTERN.findall(formatted)
    ]


def expand_examples(
    conversations: DataFrame, keep_unanswered: bool = False, turns_per_part: int = 64
) -> DataFrame:
    """Expand rows of ``conv_id``, ``turn``, ``role`` and ``text`` into training examples.

    An example is the concatenated ``text`` of the rows sharing a ``conv_id`` and ``n_turns``,
    ordered by ``part``. In its last part, ``loss_start`` and ``loss_end`` are the code point
    offsets of the reply, which is the only trainable span; in other parts they are null.
    ``is_whole`` flags an example that contains its entire conversation. With ``keep_unanswered``,
    a conversation that does not end in a reply gets an extra example with no trainable span, so
    that every turn appears in the output.

    Turns are ordered by number (nulls last), then by role and a hash of the text. Duplicate rows
    are separate turns. A null role or text is treated as empty, and rows with a null ``conv_id``
    form one conversation. Other columns are ignored, and empty input produces no examples.
    """
    if turns_per_part < 1:
        raise InvalidRequestError("a part holds at least one turn")
    pages = store_step(_paginate_turns(conversations, turns_per_part))

    is_reply = col("turn.reply_chars").isNotNull()
    final_turns = pages.select(
        "key", "part", "turns", posexplode("turns").alias("place", "turn")
    ).filter(is_reply | (col("turn.is_last") & lit(keep_unanswered)))
    example_cols = [
        col("turn.position").alias("n_turns"),
        col("turn.is_last").alias("is_whole"),
    ]
    prefix_text = array_join(F.slice("turns.text", 1, col("place") + 1), "")
    loss_end = when(is_reply, length("text").cast("long") - len(TURN_END))
    last_parts = final_turns.withColumn("text", prefix_text).select(
        "key",
        *example_cols,
        "part",
        "text",
        (loss_end - col("turn.reply_chars")).alias("loss_start"),
        loss_end.alias("loss_end"),
    )

    # Shuffle each page once per later page, and only then explode it for that page's examples.
    later_pages = (
        final_turns.filter("part > 0")
        .groupBy("key", col("part").alias("later"))
        .agg(collect_list(struct(*example_cols)).alias("examples"))
        .withColumn("part", explode(sequence(lit(0), col("later") - 1)))
    )
    earlier_parts = (
        pages.select("key", "part", array_join("turns.text", "").alias("text"))
        .join(later_pages, ["key", "part"])
        .repartition("key", "part", "later")
        .select("key", inline("examples"), "part", "text")
    )
    parts = last_parts.unionByName(earlier_parts, allowMissingColumns=True)
    return parts.select("key.conv_id", *parts.columns[1:])


def _paginate_turns(conversations: DataFrame, turns_per_part: int) -> DataFrame:
    """Format and sort each conversation's turns, then group them into numbered parts."""
    role, text = (
        coalesce(col(name).cast("string"), lit("")) for name in ("role", "text")
    )
    sort_key = struct(
        isnull("turn").alias("unnumbered"),
        "turn",
        role.alias("role"),
        md5(text).alias("hash"),
    )
    turns_df = conversations.select(
        struct("conv_id").alias("key"),
        sort_key.alias("order"),
        escape(text).alias("content"),
    )
    escaped_role = replace(escape(col("order.role")), lit("\n"), lit("\\n"))
    turn = struct(
        "position",
        concat(
            lit(TURN_START), escaped_role, lit("\n"), "content", lit(TURN_END)
        ).alias("text"),
        when(col("order.role") == TRAINED_ROLE, length("content")).alias("reply_chars"),
        isnull("following").alias("is_last"),
    )
    return (
        with_row_number_and_lead(turns_df, ["key"], ["order"])
        .repartition("key", part := expr(f"(position - 1) div {turns_per_part}"))
        .groupBy("key", part.alias("part"))
        .agg(sort_array(collect_list(turn)).alias("turns"))
    )
