"""Build chat training examples from multi-party dialogues, one per participant's perspective.

Uses only built-in Spark functions. Turns are grouped into bounded-size chunks, so a very long conversation is spread
across many tasks. Text is shuffled before the join that duplicates it for each perspective.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    floor,
    isnull,
    length,
    lit,
    regexp_replace,
    replace,
    sort_array,
    struct,
    transform,
    when,
)

from tickloom.llm.columns import hash_fraction
from tickloom.workspace import materialize

_WORD_JOINER = "\N{WORD JOINER}"


@dataclass(frozen=True)
class ChatTemplate:
    """Template that renders a turn as ``{start}{role}[ name={name}]\\n{content}{end}\\n``."""

    start: str = "<|im_start|>"
    end: str = "<|im_end|>"
    system_speaker: str = "system"
    unknown_name: str = "unknown"

    def defused(self, text: Column) -> Column:
        """Escape start and end markers in the text with an invisible word joiner to prevent turn injection."""
        for marker in (self.start, self.end):
            text = replace(
                text, lit(marker), lit(marker[0] + _WORD_JOINER + marker[1:])
            )
        return text

    def header(self, message: Column) -> Column:
        name = coalesce(concat(lit(" name="), message["name"]), lit(""))
        return concat(lit(self.start), message["role"], name, lit("\n"))

    def rendered(self, message: Column) -> Column:
        return concat(self.header(message), message["content"], lit(self.end + "\n"))


def _parts(turns: DataFrame, part_turns: int) -> DataFrame:
    """Group each dialogue into one row per chunk of ``part_turns`` consecutive turn numbers.

    Chunks skewed by duplicate turn numbers are split by turn number and then by the tie-breaking hash, so splitting
    does not affect the overall turn order.
    """
    chunk_key = struct("conv_id", floor(col("turn") / part_turns).alias("number"))
    keyed_turns = turns.withColumns(
        {"run": chunk_key, "tie": hash_fraction("speaker", "content")}
    )
    skewed_chunks = (
        keyed_turns.groupBy("run")
        .agg(ceil(count("*") / part_turns).alias("pieces"))
        .filter("pieces > 2")
    )
    is_skewed = col("pieces").isNotNull()
    turn = struct(
        isnull("turn").alias("is_unnumbered"), "turn", "tie", "speaker", "content"
    )
    return (
        keyed_turns.join(materialize(skewed_chunks, "crowded-turns"), "run", "left")
        .withColumn("piece", coalesce(floor(col("tie") * col("pieces")), lit(0)))
        .groupBy("run", when(is_skewed, col("turn")).alias("cut"), "piece")
        .agg(
            F.min("turn").alias("first_turn"),
            sort_array(collect_list(turn)).alias("turns"),
        )
        .select(struct("run.conv_id").alias("dialogue"), "first_turn", "piece", "turns")
    )


def _build_message(turn: Column, template: ChatTemplate) -> Column:
    is_assistant = turn["speaker"].eqNullSafe(col("perspective"))
    is_system = turn["speaker"].eqNullSafe(template.system_speaker)
    name = template.defused(
        regexp_replace(
            coalesce(turn["speaker"], lit(template.unknown_name)), r"\s", "_"
        )
    )
    return struct(
        turn["turn"].alias("turn"),
        when(is_assistant, "assistant")
        .when(is_system, "system")
        .otherwise("user")
        .alias("role"),
        when(~is_assistant & ~is_system, name).alias("name"),
        turn["content"].alias("content"),
        is_assistant.alias("is_trained"),
    )


def _compute_loss_spans(messages: Column, template: ChatTemplate) -> Column:
    def accumulate_spans(acc: Column, message: Column) -> Column:
        start = acc["length"] + length(template.header(message))
        end = start + length(message["content"]) + len(template.end)
        with_span = array_append(
            acc["spans"], struct(start.alias("start"), end.alias("end"))
        )
        spans = when(message["is_trained"], with_span).otherwise(acc["spans"])
        return struct((end + 1).alias("length"), spans.alias("spans"))

    initial = struct(
        lit(0).alias("length"),
        array().cast("array<struct<start: int, end: int>>").alias("spans"),
    )
    return aggregate(messages, initial, accumulate_spans, lambda acc: acc["spans"])


def render_perspectives(
    turns: DataFrame,
    speaker_col: str = "role",
    template: ChatTemplate = ChatTemplate(),
    part_turns: int = 512,
) -> DataFrame:
    """Render each dialogue in ``turns`` (conv_id, turn, ``speaker_col``, text) once per participant.

    That participant, the ``perspective``, takes the assistant role, and the others become named users. System turns
    keep their role and get no perspective. The output columns are conv_id, perspective, first_turn, piece,
    ``messages`` (turn, role, name, content, is_trained), the rendered ``text``, and ``loss_spans``: the half-open
    code point ranges of the assistant's message contents, including their end markers.

    A dialogue with turn numbers in [0, ``part_turns``) produces one row per perspective. A longer one produces
    several; concatenate their texts ordered by first_turn (nulls last) and piece to get the full dialogue.

    Null text is treated as empty. A null speaker becomes an unknown user and gets no perspective. Null turn numbers
    sort last, ties are broken arbitrarily but deterministically, and duplicate rows are kept. Rows with a null conv_id
    form one dialogue. Empty input and dialogues without participants produce no rows. Other columns are ignored.
    """
    content = template.defused(coalesce("text", lit("")))
    normalized_turns = turns.select(
        "conv_id",
        "turn",
        col(speaker_col).cast("string").alias("speaker"),
        content.alias("content"),
    )
    participants = (
        normalized_turns.filter(col("speaker") != template.system_speaker)
        .select(
            struct("conv_id").alias("dialogue"), col("speaker").alias("perspective")
        )
        .distinct()
    )
    return (
        _parts(normalized_turns, part_turns)
        .join(materialize(participants, "participants"), "dialogue")
        .withColumn(
            "messages", transform("turns", lambda turn: _build_message(turn, template))
        )
        .select(
            "dialogue.conv_id",
            "perspective",
            "first_turn",
            "piece",
            "messages",
            array_join(transform("messages", template.rendered), "").alias("text"),
            _compute_loss_spans(col("messages"), template).alias("loss_spans"),
        )
    )
