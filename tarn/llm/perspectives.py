"""Chat formatting: render a multi-speaker conversation from each speaker's perspective.

The target speaker gets the assistant role, all others become named users, and the loss mask covers
exactly the assistant's messages. Only built-in Spark functions are used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    floor,
    length,
    lit,
    regexp_replace,
    replace,
    row_number,
    sort_array,
    struct,
    transform,
    when,
)

from tarn.functions.names import column

PART_KEY = ("conv_id", "part")


@dataclass(frozen=True)
class ChatTemplate:
    """Message format: opener, header, newline, content, closer, newline.

    Defaults to ChatML.
    """

    opener: str = "<|im_start|>"
    closer: str = "<|im_end|>"

    def defused(self, text: Column) -> Column:
        """Escape markers in ``text`` by inserting a space, so they cannot delimit a message."""
        for marker in (self.opener, self.closer):
            text = replace(text, lit(marker), lit(f"{marker[0]} {marker[1:]}"))
        return text

    def head(self, role: Column, name: Column) -> Column:
        """Build the prefix that precedes a message's content."""
        header = concat_ws(
            " name=", role, regexp_replace(self.defused(name), r"(?U)\s", "_")
        )
        return concat(lit(self.opener), header, lit("\n"))

    def rendered(self, message: Column) -> Column:
        """Render a (role, name, content) struct as text."""
        prefix = self.head(message["role"], message["name"])
        return concat(prefix, message["content"], lit(f"{self.closer}\n"))


def _build_message(role: Column, name: Column, content: Column) -> Column:
    return struct(role.alias("role"), name.alias("name"), content.alias("content"))


def _chunk_dialogues(
    turns: DataFrame, system_speaker: str, template: ChatTemplate, max_turns: int
) -> DataFrame:
    """Collect each chunk's ordered ``turns``, with every non-system speaker in the user role."""
    is_system = col("speaker").eqNullSafe(system_speaker)
    base_message = _build_message(
        when(is_system, "system").otherwise("user"),
        when(~is_system, col("speaker")),
        template.defused(col("content")),
    )
    turn_window = Window.partitionBy(*PART_KEY).orderBy(
        asc_nulls_last("turn"), "speaker", "content"
    )
    preceding_window = (
        Window.partitionBy(*PART_KEY, "piece")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    start_offset = F.sum(length(template.rendered(col("heard")))).over(preceding_window)
    return (
        turns.withColumns(
            {"place": row_number().over(turn_window) - 1, "heard": base_message}
        )
        .withColumn("piece", floor(col("place") / max_turns))
        .withColumn("start", coalesce(start_offset, lit(0)))
        .groupBy(*PART_KEY, "piece")
        .agg(
            sort_array(
                collect_list(struct("place", "speaker", "heard", "start"))
            ).alias("turns")
        )
    )


def rotate_perspectives(
    turns: DataFrame,
    conversation: str = "conv_id",
    order: str = "turn",
    speaker: str = "role",
    text: str = "text",
    system_speaker: str = "system",
    template: ChatTemplate = ChatTemplate(),
    max_turns: int = 1_024,
) -> DataFrame:
    """Build one training example per participant per conversation.

    Returns ``conv_id``, ``part``, ``piece``, ``participant``, ``messages`` (role, name, content),
    ``loss_mask`` (a flag per message), ``text``, ``loss_spans`` and ``n_loss_chars``. Each span is
    a zero-based code point range ``[start, end)`` covering one of the participant's messages and
    its closing marker.

    Long conversations are split into rows of at most ``max_turns`` turns, never truncated. ``part``
    is the turn number divided by ``max_turns``, which distributes a long conversation across tasks.
    ``piece`` exceeds 0 only when duplicate turn numbers overflow a part. Every participant gets
    every chunk of the conversation, including chunks in which they have no messages.

    Ties on turn number are broken by speaker and text, and duplicate rows are kept. Null turn
    numbers sort last in part 0. Null text is treated as empty. A null speaker becomes an unnamed
    user and, like ``system_speaker``, is not a participant. Rows with a null conversation id and
    conversations without participants produce no examples. Other input columns are ignored.
    """
    normalised_turns = turns.filter(column(conversation).isNotNull()).select(
        column(conversation).alias("conv_id"),
        coalesce(floor(column(order) / max_turns), lit(0)).alias("part"),
        column(order).alias("turn"),
        column(speaker).cast("string").alias("speaker"),
        coalesce(column(text), lit("")).alias("content"),
    )
    participants = (
        normalised_turns.filter(col("speaker") != system_speaker)
        .select("conv_id", col("speaker").alias("participant"))
        .distinct()
    )
    perspectives = (
        normalised_turns.select(*PART_KEY).distinct().join(participants, "conv_id")
    )

    assistant_role = lit("assistant")
    null_name = lit(None).cast("string")
    assistant_prefix_len = length(template.head(assistant_role, null_name))
    prefix_len_delta = (
        length(template.head(lit("user"), col("participant"))) - assistant_prefix_len
    )

    def is_assistant_turn(turn: Column) -> Column:
        return turn["speaker"].eqNullSafe(col("participant"))

    def to_message(turn: Column) -> Column:
        assistant_message = _build_message(
            assistant_role, null_name, turn["heard"]["content"]
        )
        return when(is_assistant_turn(turn), assistant_message).otherwise(turn["heard"])

    def to_loss_span(turn: Column, n_prior_assistant_turns: Column) -> Column:
        start = (
            turn["start"]
            - n_prior_assistant_turns * prefix_len_delta
            + assistant_prefix_len
        )
        end = start + length(turn["heard"]["content"]) + len(template.closer)
        return struct(start.alias("start"), end.alias("end"))

    examples = (
        _chunk_dialogues(normalised_turns, system_speaker, template, max_turns)
        .join(perspectives, list(PART_KEY))
        .withColumns(
            {
                "messages": transform("turns", to_message),
                "loss_spans": transform(
                    F.filter("turns", is_assistant_turn), to_loss_span
                ),
            }
        )
    )
    n_loss_chars = aggregate(
        "loss_spans",
        lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )
    return examples.select(
        *PART_KEY,
        "piece",
        "participant",
        "messages",
        transform("turns", is_assistant_turn).alias("loss_mask"),
        array_join(transform("messages", template.rendered), "").alias("text"),
        "loss_spans",
        n_loss_chars.alias("n_loss_chars"),
    )
